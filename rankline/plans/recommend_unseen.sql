-- Ten best unrated catalog items per user under logit = sum_k ((k+1)/8) sin(u+k) cos(i+k) - 0.5.
WITH rated AS (SELECT DISTINCT "user", item FROM ratings WHERE "user" >= 0 AND item >= 0),
pairs AS (
    SELECT u."user", i.item FROM (SELECT DISTINCT "user" FROM rated) u, (SELECT DISTINCT item FROM rated) i
    WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r."user" = u."user" AND r.item = i.item)
), scored AS (
    SELECT *, list_sum(list_transform(range(8), lambda k: ((k + 1) / 8) * sin("user" + k) * cos(item + k))) - 0.5 AS logit FROM pairs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY logit DESC, item) AS rk FROM scored
)
SELECT "user", CAST(rk AS INTEGER) AS rank, item, logit FROM ranked WHERE rk <= 10
