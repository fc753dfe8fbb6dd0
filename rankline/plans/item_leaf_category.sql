-- Last element of each category path; NULL for a missing or empty path.
SELECT asin, CASE WHEN len(category) > 0 THEN category[len(category)] END AS leaf FROM product_meta
