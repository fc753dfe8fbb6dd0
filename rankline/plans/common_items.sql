-- Products in both tables with their row counts in each.
WITH r AS (SELECT asin, count(*) AS n_reviews FROM reviews WHERE asin IS NOT NULL GROUP BY asin),
m AS (SELECT asin, count(*) AS n_meta_rows FROM product_meta GROUP BY asin)
SELECT asin, n_reviews, n_meta_rows FROM r JOIN m USING (asin)
