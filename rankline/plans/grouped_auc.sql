-- Mean over C9 groups of the AUC of I5, one-class groups skipped.
WITH scores AS (
    SELECT coalesce(C9, '-1') AS field, CASE WHEN I5 IS NULL OR isnan(I5) THEN 0.0 ELSE I5 END AS score, Label
    FROM ctr_train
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
SELECT avg(CASE WHEN n_pos * n_neg > 0 THEN wins / (n_pos * n_neg) END) AS gauc,
       count(CASE WHEN n_pos * n_neg > 0 THEN 1 END) AS n_groups,
       CAST(count(*) - count(CASE WHEN n_pos * n_neg > 0 THEN 1 END) AS BIGINT) AS n_skipped
FROM per
