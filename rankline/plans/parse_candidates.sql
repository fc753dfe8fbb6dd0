-- One row per integer of each well-formed candidate line; the held-out item is pos 0.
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
SELECT list_id, "user", item, CAST(pos AS INTEGER) AS pos, CAST(pos = 0 AS INTEGER) AS label FROM items
