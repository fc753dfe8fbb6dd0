-- Gap-free numbering: reviewers from 0, products from 1, leaf categories from 0.
WITH p AS (SELECT * FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL),
u AS (SELECT DISTINCT reviewerID AS value FROM p),
i AS (SELECT DISTINCT asin AS value FROM p),
c AS (SELECT DISTINCT category[len(category)] AS value FROM product_meta WHERE len(category) > 0)
SELECT 'reviewerID' AS field, value, CAST(row_number() OVER (ORDER BY value) - 1 AS BIGINT) AS id FROM u
UNION ALL SELECT 'asin', value, CAST(row_number() OVER (ORDER BY value) AS BIGINT) FROM i
UNION ALL SELECT 'category', value, CAST(row_number() OVER (ORDER BY value) - 1 AS BIGINT) FROM c
