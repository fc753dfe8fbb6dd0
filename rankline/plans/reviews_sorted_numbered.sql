-- Valid rows with their 0-based position in (reviewer, day, product, arrival, text) order.
SELECT row_number() OVER (ORDER BY reviewerID, unixReviewTime, asin, arrived_at, reviewText) - 1 AS row_no,
       reviewerID, asin, unixReviewTime, arrived_at
FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL AND overall BETWEEN 1 AND 5
