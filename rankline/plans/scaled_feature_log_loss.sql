-- Binary cross-entropy of min-max scaled I5 as a probability, each log floored at -100.
WITH x AS (
    SELECT Label AS y, CASE WHEN I5 IS NULL OR isnan(I5) THEN 0.0 ELSE I5 END AS v FROM ctr_train
), b AS (SELECT min(v) AS lo, max(v) AS hi FROM x), p AS (
    SELECT y, CASE WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo) END AS p FROM x, b
), l AS (
    SELECT y, CASE WHEN p > 0 THEN ln(p) ELSE '-inf'::DOUBLE END AS lp,
           CASE WHEN p < 1 THEN ln(1 - p) ELSE '-inf'::DOUBLE END AS lq FROM p
)
SELECT avg(-(y * greatest(lp, -100) + (1 - y) * greatest(lq, -100))) AS log_loss, count(*) AS n,
       CAST(sum(CASE WHEN (y = 1 AND lp < -100) OR (y <> 1 AND lq < -100) THEN 1 ELSE 0 END) AS BIGINT) AS n_floored
FROM l
