-- Parsed histories (non-zero ids), their true length and whether the row is consistent.
WITH p AS (SELECT *, list_transform(string_split(hist_movie_id, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)) AS ids FROM movie_samples), h AS (
    SELECT *, list_filter(ids, lambda x: x IS NOT NULL AND x <> 0) AS hist,
           len(list_filter(ids, lambda x: x IS NULL)) = 0 AS all_ints FROM p
)
SELECT user_id, gender, age, hist, hist_len, CAST(len(hist) AS INTEGER) AS true_len, movie_id, movie_type_id, label,
       coalesce(all_ints AND hist_len = len(hist), false) AS valid
FROM h
