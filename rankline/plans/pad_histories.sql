-- Histories right-padded with 0 to the longest length, keeping the latest ids.
WITH h AS (SELECT user_id, movie_id, label, list_filter(list_transform(string_split(hist_movie_id, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NULL OR x <> 0) AS hist FROM movie_samples),
l AS (SELECT max(len(hist)) AS n FROM h)
SELECT user_id, movie_id, label,
       list_concat(CASE WHEN len(hist) > n THEN hist[len(hist) - n + 1:] ELSE hist END,
                   list_transform(range(greatest(n - len(hist), 0)), lambda x: 0::BIGINT)) AS padded
FROM h, l
