-- Per (user, item): rating and ts of the latest row (NULL ts oldest; ties larger rating, NULL lowest), first ts, rows.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY "user", item
                                 ORDER BY ts IS NOT NULL DESC, ts DESC, rating IS NOT NULL DESC, rating DESC) AS rn,
           min(ts) OVER (PARTITION BY "user", item) AS first_ts,
           count(*) OVER (PARTITION BY "user", item) AS n_rows
    FROM ratings WHERE "user" IS NOT NULL AND item IS NOT NULL
)
SELECT "user", item, rating, ts, first_ts, n_rows FROM r WHERE rn = 1
