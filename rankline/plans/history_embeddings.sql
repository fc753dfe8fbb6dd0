-- One vector per history position: sin(id + k) for real ids, zeros for padding.
SELECT user_id, movie_id,
       list_transform(list_transform(string_split(hist_movie_id, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda m: CASE WHEN m = 0 THEN [0.0, 0.0, 0.0, 0.0]
                                              ELSE list_transform(range(4), lambda k: sin(m + k)) END) AS vecs
FROM movie_samples
