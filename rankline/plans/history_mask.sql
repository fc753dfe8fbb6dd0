-- Real (non-zero) positions of each stored history and the true length.
WITH p AS (SELECT *, list_transform(string_split(hist_movie_id, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)) AS ids FROM movie_samples)
SELECT user_id, movie_id, hist_len, list_transform(ids, lambda x: x <> 0) AS mask,
       CAST(len(list_filter(ids, lambda x: x <> 0)) AS INTEGER) AS length
FROM p
