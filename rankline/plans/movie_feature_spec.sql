-- Model inputs of the movie samples; target and histories share the movie universe plus padding.
WITH ids AS (
    SELECT movie_id AS id FROM movie_samples
    UNION
    SELECT TRY_CAST(trim(x) AS BIGINT) FROM (SELECT unnest(string_split(hist_movie_id, ',')) AS x FROM movie_samples)
), universe AS (SELECT count(*) + 1 AS n FROM ids WHERE id <> 0)
SELECT field, 'dense' AS kind, CAST(NULL AS BIGINT) AS cardinality, CAST(NULL AS INTEGER) AS dim FROM (VALUES ('age'), ('hist_len')) t(field)
UNION ALL SELECT 'user_id', 'sparse', count(DISTINCT user_id), 8 FROM movie_samples
UNION ALL SELECT 'gender', 'sparse', count(DISTINCT gender), 8 FROM movie_samples
UNION ALL SELECT 'movie_type_id', 'sparse', count(DISTINCT movie_type_id), 8 FROM movie_samples
UNION ALL SELECT field, kind, n, 8 FROM universe, (VALUES ('movie_id', 'sparse'), ('hist_movie_id', 'sequence'), ('neg_hist_movies_id', 'sequence')) t(field, kind)
