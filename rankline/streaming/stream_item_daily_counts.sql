-- Per product and UTC review day: distinct reviews, reviewers and the mean of each review's first-arrived rating.
WITH v AS (
    SELECT * FROM reviews
    WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL AND overall BETWEEN 1 AND 5
), b AS (
    SELECT *, row_number() OVER (PARTITION BY reviewerID, asin, unixReviewTime ORDER BY arrived_at, reviewText, overall) AS rn
    FROM v
)
SELECT asin, DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS day, count(*) AS n_reviews,
       count(DISTINCT reviewerID) AS n_reviewers, avg(overall) AS avg_overall
FROM b WHERE rn = 1 GROUP BY asin, DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)
