-- Held-out item's rank when each list is ordered by distinct raters, then item id.
WITH cleaned AS (
    SELECT list_id, regexp_replace(line, '[ \t\r]+$', '') AS l FROM candidates
), good AS (
    SELECT list_id,
           CAST(regexp_extract(l, '^\( *([0-9]+) *, *([0-9]+) *\)((\t[0-9]+)+)$', 1) AS BIGINT) AS "user",
           CAST(regexp_extract(l, '^\( *([0-9]+) *, *([0-9]+) *\)((\t[0-9]+)+)$', 2) AS BIGINT) AS item,
           substr(regexp_extract(l, '^\( *([0-9]+) *, *([0-9]+) *\)((\t[0-9]+)+)$', 3), 2) AS rest
    FROM cleaned
    WHERE regexp_matches(l, '^\( *([0-9]+) *, *([0-9]+) *\)((\t[0-9]+)+)$')
), lists AS (
    SELECT list_id, "user",
           list_concat([item], list_transform(string_split(rest, chr(9)), lambda x: CAST(x AS BIGINT))) AS its
    FROM good
), items AS (
    SELECT list_id, "user", unnest(its) AS item, unnest(range(len(its))) AS pos FROM lists
)
, list_items AS (
    SELECT list_id, "user", item, min(pos) AS pos FROM items GROUP BY list_id, "user", item
), scores AS (
    SELECT item, count(DISTINCT "user") AS score FROM ratings
    WHERE "user" IS NOT NULL AND item IS NOT NULL GROUP BY item
), ranked AS (
    SELECT li.*, row_number() OVER (PARTITION BY list_id ORDER BY coalesce(s.score, 0) DESC, li.item) AS rk,
           count(*) OVER (PARTITION BY list_id) AS n
    FROM list_items li LEFT JOIN scores s USING (item)
)
SELECT list_id, "user", item, CAST(n AS INTEGER) AS n_candidates, CAST(rk AS INTEGER) AS rank,
       CAST(rk <= 10 AS INTEGER) AS hit,
       CASE WHEN rk <= 10 THEN 1.0 / log2(rk + 1) ELSE 0.0 END AS ndcg
FROM ranked WHERE pos = 0
