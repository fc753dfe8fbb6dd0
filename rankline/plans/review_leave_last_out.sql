-- Positions 2..m labelled test (m), validation (m - 1 when m >= 3) or train.
WITH s AS (
    SELECT reviewerID, asin,
           row_number() OVER (PARTITION BY reviewerID ORDER BY unixReviewTime, asin, arrived_at) AS t,
           count(*) OVER (PARTITION BY reviewerID) AS m
    FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL AND overall BETWEEN 1 AND 5
)
SELECT reviewerID, CAST(t AS INTEGER) AS t, CAST(m AS INTEGER) AS m, asin,
       CASE WHEN t = m THEN 'test' WHEN t = m - 1 AND m >= 3 THEN 'validation' ELSE 'train' END AS split
FROM s WHERE t >= 2
