-- Movies seen as history (rows holding them, once per row) or as target.
WITH h AS (
    SELECT DISTINCT rid, id FROM (
        SELECT row_number() OVER () AS rid, unnest(list_filter(list_transform(string_split(hist_movie_id, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NOT NULL AND x <> 0)) AS id FROM movie_samples)
), nh AS (SELECT id AS movie_id, count(*) AS n_hist FROM h GROUP BY id),
nt AS (SELECT movie_id, count(*) AS n_target FROM movie_samples WHERE movie_id <> 0 GROUP BY movie_id)
SELECT movie_id, coalesce(n_hist, 0) AS n_hist, coalesce(n_target, 0) AS n_target
FROM nh FULL JOIN nt USING (movie_id)
