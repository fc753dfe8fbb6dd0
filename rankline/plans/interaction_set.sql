-- Binary user-item set with rows per pair.
SELECT "user", item, CAST(1.0 AS DOUBLE) AS value, count(*) AS n_rows FROM ratings
WHERE "user" IS NOT NULL AND item IS NOT NULL GROUP BY "user", item
