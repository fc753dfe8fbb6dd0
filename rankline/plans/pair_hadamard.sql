-- sin(u + k) * cos(i + k), k = 0..7, for every distinct observed pair.
SELECT DISTINCT "user", item, list_transform(range(8), lambda k: sin("user" + k) * cos(item + k)) AS prod
FROM ratings WHERE "user" IS NOT NULL AND item IS NOT NULL
