-- Usable rating rows as implicit positives.
SELECT "user", item, ts FROM ratings
WHERE "user" IS NOT NULL AND item IS NOT NULL AND "user" >= 0 AND item >= 0
