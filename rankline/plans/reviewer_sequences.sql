-- Each reviewer's products ordered by day, product, arrival; repeats kept.
SELECT reviewerID, list(asin ORDER BY unixReviewTime, asin, arrived_at) AS items, CAST(count(*) AS INTEGER) AS n,
       min(unixReviewTime) AS first_time, max(unixReviewTime) AS last_time
FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL AND overall BETWEEN 1 AND 5 GROUP BY reviewerID
