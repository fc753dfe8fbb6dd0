-- Valid reviews of categorised products with names, numbered per reviewer in time order.
WITH cats AS (
    SELECT asin, min(category[len(category)]) AS category FROM product_meta WHERE len(category) > 0 GROUP BY asin
)
SELECT reviewerID, CAST(row_number() OVER (PARTITION BY reviewerID ORDER BY unixReviewTime, asin, arrived_at) - 1 AS INTEGER) AS pos,
       asin, category, unixReviewTime AS time
FROM reviews JOIN cats USING (asin)
WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL AND overall BETWEEN 1 AND 5
