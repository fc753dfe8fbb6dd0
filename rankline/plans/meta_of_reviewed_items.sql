-- Metadata rows of products with at least one review.
SELECT asin, title, brand, price, category FROM product_meta
WHERE asin IN (SELECT asin FROM reviews WHERE asin IS NOT NULL)
