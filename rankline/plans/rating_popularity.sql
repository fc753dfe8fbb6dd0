-- Distinct raters, rows and popularity rank per item.
WITH p AS (
    SELECT item, count(DISTINCT "user") AS n_users, count(*) AS n_rows FROM ratings
    WHERE "user" IS NOT NULL AND item IS NOT NULL GROUP BY item
)
SELECT item, n_users, n_rows, row_number() OVER (ORDER BY n_users DESC, item) AS pop_rank FROM p
