-- Exact AUC of each numeric column alone as the click score, ties counting one half.
WITH scores AS (
    SELECT 'I1' AS field, CASE WHEN I1 IS NULL OR isnan(I1) THEN 0.0 ELSE I1 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I2' AS field, CASE WHEN I2 IS NULL OR isnan(I2) THEN 0.0 ELSE I2 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I3' AS field, CASE WHEN I3 IS NULL OR isnan(I3) THEN 0.0 ELSE I3 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I4' AS field, CASE WHEN I4 IS NULL OR isnan(I4) THEN 0.0 ELSE I4 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I5' AS field, CASE WHEN I5 IS NULL OR isnan(I5) THEN 0.0 ELSE I5 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I6' AS field, CASE WHEN I6 IS NULL OR isnan(I6) THEN 0.0 ELSE I6 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I7' AS field, CASE WHEN I7 IS NULL OR isnan(I7) THEN 0.0 ELSE I7 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I8' AS field, CASE WHEN I8 IS NULL OR isnan(I8) THEN 0.0 ELSE I8 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I9' AS field, CASE WHEN I9 IS NULL OR isnan(I9) THEN 0.0 ELSE I9 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I10' AS field, CASE WHEN I10 IS NULL OR isnan(I10) THEN 0.0 ELSE I10 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I11' AS field, CASE WHEN I11 IS NULL OR isnan(I11) THEN 0.0 ELSE I11 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I12' AS field, CASE WHEN I12 IS NULL OR isnan(I12) THEN 0.0 ELSE I12 END AS score, Label FROM ctr_train
    UNION ALL SELECT 'I13' AS field, CASE WHEN I13 IS NULL OR isnan(I13) THEN 0.0 ELSE I13 END AS score, Label FROM ctr_train
), counts AS (
    SELECT field, score, sum(CASE WHEN Label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN Label = 1 THEN 0 ELSE 1 END) AS neg
    FROM scores GROUP BY field, score
), run AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY field ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM counts
), per AS (
    SELECT field, sum(pos * below + 0.5 * pos * neg) AS wins, sum(pos) AS n_pos, sum(neg) AS n_neg FROM run GROUP BY field
)
SELECT field, CASE WHEN n_pos * n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc,
       CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM per
