-- Smallest leaf per product, numbered among the distinct chosen leaves.
WITH cats AS (
    SELECT asin, min(category[len(category)]) AS category, count(DISTINCT category) AS n_paths
    FROM product_meta WHERE len(category) > 0 GROUP BY asin
), ids AS (
    SELECT category, row_number() OVER (ORDER BY category) - 1 AS cate_id FROM (SELECT DISTINCT category FROM cats)
)
SELECT asin, category, CAST(cate_id AS BIGINT) AS cate_id, CAST(n_paths AS INTEGER) AS n_paths FROM cats JOIN ids USING (category)
