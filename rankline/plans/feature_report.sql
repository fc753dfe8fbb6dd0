-- Per feature: missing share, distinct non-missing values, numeric range and single-feature AUC.
WITH d AS (
    SELECT 'I1' AS field, Label, CASE WHEN isnan(I1) THEN NULL ELSE I1 END AS x FROM ctr_train
    UNION ALL SELECT 'I2' AS field, Label, CASE WHEN isnan(I2) THEN NULL ELSE I2 END AS x FROM ctr_train
    UNION ALL SELECT 'I3' AS field, Label, CASE WHEN isnan(I3) THEN NULL ELSE I3 END AS x FROM ctr_train
    UNION ALL SELECT 'I4' AS field, Label, CASE WHEN isnan(I4) THEN NULL ELSE I4 END AS x FROM ctr_train
    UNION ALL SELECT 'I5' AS field, Label, CASE WHEN isnan(I5) THEN NULL ELSE I5 END AS x FROM ctr_train
    UNION ALL SELECT 'I6' AS field, Label, CASE WHEN isnan(I6) THEN NULL ELSE I6 END AS x FROM ctr_train
    UNION ALL SELECT 'I7' AS field, Label, CASE WHEN isnan(I7) THEN NULL ELSE I7 END AS x FROM ctr_train
    UNION ALL SELECT 'I8' AS field, Label, CASE WHEN isnan(I8) THEN NULL ELSE I8 END AS x FROM ctr_train
    UNION ALL SELECT 'I9' AS field, Label, CASE WHEN isnan(I9) THEN NULL ELSE I9 END AS x FROM ctr_train
    UNION ALL SELECT 'I10' AS field, Label, CASE WHEN isnan(I10) THEN NULL ELSE I10 END AS x FROM ctr_train
    UNION ALL SELECT 'I11' AS field, Label, CASE WHEN isnan(I11) THEN NULL ELSE I11 END AS x FROM ctr_train
    UNION ALL SELECT 'I12' AS field, Label, CASE WHEN isnan(I12) THEN NULL ELSE I12 END AS x FROM ctr_train
    UNION ALL SELECT 'I13' AS field, Label, CASE WHEN isnan(I13) THEN NULL ELSE I13 END AS x FROM ctr_train
), scores AS (SELECT field, coalesce(x, 0.0) AS score, Label FROM d), counts AS (
    SELECT field, score, sum(CASE WHEN Label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN Label = 1 THEN 0 ELSE 1 END) AS neg
    FROM scores GROUP BY field, score
), run AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY field ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM counts
), per AS (
    SELECT field, sum(pos * below + 0.5 * pos * neg) AS wins, sum(pos) AS n_pos, sum(neg) AS n_neg FROM run GROUP BY field
), stats AS (
    SELECT field, count(*) FILTER (WHERE x IS NULL) / count(*) AS null_share, count(DISTINCT x) AS n_distinct,
           min(x) AS min, max(x) AS max FROM d GROUP BY field
)
SELECT s.field, s.null_share, s.n_distinct, s.min, s.max,
       CASE WHEN n_pos * n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc
FROM stats s JOIN per USING (field)
UNION ALL
SELECT field, null_share, n_distinct, NULL, NULL, NULL FROM (
    SELECT 'C1' AS field, count(*) FILTER (WHERE C1 IS NULL) / count(*) AS null_share, count(DISTINCT C1) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C2' AS field, count(*) FILTER (WHERE C2 IS NULL) / count(*) AS null_share, count(DISTINCT C2) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C3' AS field, count(*) FILTER (WHERE C3 IS NULL) / count(*) AS null_share, count(DISTINCT C3) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C4' AS field, count(*) FILTER (WHERE C4 IS NULL) / count(*) AS null_share, count(DISTINCT C4) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C5' AS field, count(*) FILTER (WHERE C5 IS NULL) / count(*) AS null_share, count(DISTINCT C5) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C6' AS field, count(*) FILTER (WHERE C6 IS NULL) / count(*) AS null_share, count(DISTINCT C6) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C7' AS field, count(*) FILTER (WHERE C7 IS NULL) / count(*) AS null_share, count(DISTINCT C7) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C8' AS field, count(*) FILTER (WHERE C8 IS NULL) / count(*) AS null_share, count(DISTINCT C8) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C9' AS field, count(*) FILTER (WHERE C9 IS NULL) / count(*) AS null_share, count(DISTINCT C9) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C10' AS field, count(*) FILTER (WHERE C10 IS NULL) / count(*) AS null_share, count(DISTINCT C10) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C11' AS field, count(*) FILTER (WHERE C11 IS NULL) / count(*) AS null_share, count(DISTINCT C11) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C12' AS field, count(*) FILTER (WHERE C12 IS NULL) / count(*) AS null_share, count(DISTINCT C12) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C13' AS field, count(*) FILTER (WHERE C13 IS NULL) / count(*) AS null_share, count(DISTINCT C13) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C14' AS field, count(*) FILTER (WHERE C14 IS NULL) / count(*) AS null_share, count(DISTINCT C14) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C15' AS field, count(*) FILTER (WHERE C15 IS NULL) / count(*) AS null_share, count(DISTINCT C15) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C16' AS field, count(*) FILTER (WHERE C16 IS NULL) / count(*) AS null_share, count(DISTINCT C16) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C17' AS field, count(*) FILTER (WHERE C17 IS NULL) / count(*) AS null_share, count(DISTINCT C17) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C18' AS field, count(*) FILTER (WHERE C18 IS NULL) / count(*) AS null_share, count(DISTINCT C18) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C19' AS field, count(*) FILTER (WHERE C19 IS NULL) / count(*) AS null_share, count(DISTINCT C19) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C20' AS field, count(*) FILTER (WHERE C20 IS NULL) / count(*) AS null_share, count(DISTINCT C20) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C21' AS field, count(*) FILTER (WHERE C21 IS NULL) / count(*) AS null_share, count(DISTINCT C21) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C22' AS field, count(*) FILTER (WHERE C22 IS NULL) / count(*) AS null_share, count(DISTINCT C22) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C23' AS field, count(*) FILTER (WHERE C23 IS NULL) / count(*) AS null_share, count(DISTINCT C23) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C24' AS field, count(*) FILTER (WHERE C24 IS NULL) / count(*) AS null_share, count(DISTINCT C24) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C25' AS field, count(*) FILTER (WHERE C25 IS NULL) / count(*) AS null_share, count(DISTINCT C25) AS n_distinct FROM ctr_train
    UNION ALL SELECT 'C26' AS field, count(*) FILTER (WHERE C26 IS NULL) / count(*) AS null_share, count(DISTINCT C26) AS n_distinct FROM ctr_train
)
