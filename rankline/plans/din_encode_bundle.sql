-- Valid reviews of categorised products, all reviewers, id-encoded and numbered per user in time order.
WITH cats AS (
    SELECT asin, min(category[len(category)]) AS category, count(DISTINCT category) AS n_paths
    FROM product_meta WHERE len(category) > 0 GROUP BY asin
), k AS (
    SELECT r.reviewerID, r.asin, r.unixReviewTime, r.arrived_at, c.category
    FROM reviews r JOIN cats c USING (asin)
    WHERE r.reviewerID IS NOT NULL AND r.asin IS NOT NULL AND r.unixReviewTime IS NOT NULL AND r.overall BETWEEN 1 AND 5
), u AS (SELECT reviewerID, row_number() OVER (ORDER BY reviewerID) - 1 AS user_id FROM (SELECT DISTINCT reviewerID FROM k)),
i AS (SELECT asin, row_number() OVER (ORDER BY asin) AS item_id FROM (SELECT DISTINCT asin FROM k)),
g AS (SELECT category, row_number() OVER (ORDER BY category) - 1 AS cate_id FROM (SELECT DISTINCT category FROM k))
SELECT CAST(user_id AS BIGINT) AS user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY unixReviewTime, asin, arrived_at) - 1 AS INTEGER) AS seq,
       CAST(item_id AS BIGINT) AS item_id, CAST(cate_id AS BIGINT) AS cate_id, unixReviewTime AS time
FROM k JOIN u USING (reviewerID) JOIN i USING (asin) JOIN g USING (category)
