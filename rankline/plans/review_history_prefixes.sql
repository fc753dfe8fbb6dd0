-- For positions t >= 2: the latest 40 earlier products and the product at t.
WITH s AS (
    SELECT reviewerID, asin,
           row_number() OVER w AS t,
           list(asin) OVER (w ROWS BETWEEN 40 PRECEDING AND 1 PRECEDING) AS hist
    FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL AND overall BETWEEN 1 AND 5
    WINDOW w AS (PARTITION BY reviewerID ORDER BY unixReviewTime, asin, arrived_at)
)
SELECT reviewerID, CAST(t AS INTEGER) AS t, hist, asin AS target FROM s WHERE t >= 2
