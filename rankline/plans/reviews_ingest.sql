-- Valid reviews collapsed per (reviewer, product, day): first-arrived copy, then smaller text.
WITH v AS (SELECT * FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL AND overall BETWEEN 1 AND 5), r AS (
    SELECT *, row_number() OVER (PARTITION BY reviewerID, asin, unixReviewTime ORDER BY arrived_at, reviewText, overall) AS rn,
           count(*) OVER (PARTITION BY reviewerID, asin, unixReviewTime) AS n_copies
    FROM v
)
SELECT reviewerID, asin, unixReviewTime, overall, arrived_at, n_copies FROM r WHERE rn = 1
