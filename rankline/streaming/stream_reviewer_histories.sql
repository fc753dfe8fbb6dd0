-- Each reviewer's distinct reviews: the latest 40 products by (day, product), count and last day.
WITH k AS (
    SELECT DISTINCT reviewerID, asin, unixReviewTime FROM reviews
    WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL AND overall BETWEEN 1 AND 5
), r AS (
    SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY unixReviewTime DESC, asin DESC) AS back FROM k
)
SELECT reviewerID, list(asin ORDER BY unixReviewTime, asin) FILTER (WHERE back <= 40) AS hist,
       count(*) AS n_reviews, max(unixReviewTime) AS last_time
FROM r GROUP BY reviewerID
