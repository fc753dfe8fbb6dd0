-- Id range sizes (max + 1) and distinct counts of users and items.
SELECT max("user") + 1 AS user_num, max(item) + 1 AS item_num,
       count(DISTINCT "user") AS n_users, count(DISTINCT item) AS n_items
FROM ratings WHERE "user" IS NOT NULL AND item IS NOT NULL
