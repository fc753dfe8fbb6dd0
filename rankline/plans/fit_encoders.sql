-- Vocabularies of the labelled log: 0-based rank of each value in code-point order.
WITH train_filled AS (
    SELECT Id, Label,
           CASE WHEN I1 IS NULL OR isnan(I1) THEN 0.0 ELSE I1 END AS I1,
           CASE WHEN I2 IS NULL OR isnan(I2) THEN 0.0 ELSE I2 END AS I2,
           CASE WHEN I3 IS NULL OR isnan(I3) THEN 0.0 ELSE I3 END AS I3,
           CASE WHEN I4 IS NULL OR isnan(I4) THEN 0.0 ELSE I4 END AS I4,
           CASE WHEN I5 IS NULL OR isnan(I5) THEN 0.0 ELSE I5 END AS I5,
           CASE WHEN I6 IS NULL OR isnan(I6) THEN 0.0 ELSE I6 END AS I6,
           CASE WHEN I7 IS NULL OR isnan(I7) THEN 0.0 ELSE I7 END AS I7,
           CASE WHEN I8 IS NULL OR isnan(I8) THEN 0.0 ELSE I8 END AS I8,
           CASE WHEN I9 IS NULL OR isnan(I9) THEN 0.0 ELSE I9 END AS I9,
           CASE WHEN I10 IS NULL OR isnan(I10) THEN 0.0 ELSE I10 END AS I10,
           CASE WHEN I11 IS NULL OR isnan(I11) THEN 0.0 ELSE I11 END AS I11,
           CASE WHEN I12 IS NULL OR isnan(I12) THEN 0.0 ELSE I12 END AS I12,
           CASE WHEN I13 IS NULL OR isnan(I13) THEN 0.0 ELSE I13 END AS I13,
           coalesce(C1, '-1') AS C1,
           coalesce(C2, '-1') AS C2,
           coalesce(C3, '-1') AS C3,
           coalesce(C4, '-1') AS C4,
           coalesce(C5, '-1') AS C5,
           coalesce(C6, '-1') AS C6,
           coalesce(C7, '-1') AS C7,
           coalesce(C8, '-1') AS C8,
           coalesce(C9, '-1') AS C9,
           coalesce(C10, '-1') AS C10,
           coalesce(C11, '-1') AS C11,
           coalesce(C12, '-1') AS C12,
           coalesce(C13, '-1') AS C13,
           coalesce(C14, '-1') AS C14,
           coalesce(C15, '-1') AS C15,
           coalesce(C16, '-1') AS C16,
           coalesce(C17, '-1') AS C17,
           coalesce(C18, '-1') AS C18,
           coalesce(C19, '-1') AS C19,
           coalesce(C20, '-1') AS C20,
           coalesce(C21, '-1') AS C21,
           coalesce(C22, '-1') AS C22,
           coalesce(C23, '-1') AS C23,
           coalesce(C24, '-1') AS C24,
           coalesce(C25, '-1') AS C25,
           coalesce(C26, '-1') AS C26
    FROM ctr_train
), vals AS (
    SELECT DISTINCT 'C1' AS field, C1 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C2' AS field, C2 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C3' AS field, C3 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C4' AS field, C4 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C5' AS field, C5 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C6' AS field, C6 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C7' AS field, C7 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C8' AS field, C8 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C9' AS field, C9 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C10' AS field, C10 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C11' AS field, C11 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C12' AS field, C12 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C13' AS field, C13 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C14' AS field, C14 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C15' AS field, C15 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C16' AS field, C16 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C17' AS field, C17 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C18' AS field, C18 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C19' AS field, C19 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C20' AS field, C20 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C21' AS field, C21 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C22' AS field, C22 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C23' AS field, C23 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C24' AS field, C24 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C25' AS field, C25 AS value FROM train_filled
    UNION ALL SELECT DISTINCT 'C26' AS field, C26 AS value FROM train_filled
), vocab AS (
    SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS BIGINT) AS id FROM vals
)
SELECT field, value, id FROM vocab
