-- Distinct users, items and categories and rows among valid reviews of categorised products.
WITH cats AS (
    SELECT asin, min(category[len(category)]) AS category, count(DISTINCT category) AS n_paths
    FROM product_meta WHERE len(category) > 0 GROUP BY asin
), v AS (SELECT r.reviewerID, r.asin, c.category FROM reviews r JOIN cats c USING (asin) WHERE r.reviewerID IS NOT NULL AND r.asin IS NOT NULL AND r.unixReviewTime IS NOT NULL AND r.overall BETWEEN 1 AND 5)
SELECT count(DISTINCT reviewerID) AS user_count, count(DISTINCT asin) AS item_count,
       count(DISTINCT category) AS cate_count, count(*) AS example_count FROM v
