-- Min-max bounds of the numeric columns over the labelled log, missing as 0.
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
), bounds AS (
    SELECT 'I1' AS field, min(I1) AS lo, max(I1) AS hi FROM train_filled
    UNION ALL SELECT 'I2' AS field, min(I2) AS lo, max(I2) AS hi FROM train_filled
    UNION ALL SELECT 'I3' AS field, min(I3) AS lo, max(I3) AS hi FROM train_filled
    UNION ALL SELECT 'I4' AS field, min(I4) AS lo, max(I4) AS hi FROM train_filled
    UNION ALL SELECT 'I5' AS field, min(I5) AS lo, max(I5) AS hi FROM train_filled
    UNION ALL SELECT 'I6' AS field, min(I6) AS lo, max(I6) AS hi FROM train_filled
    UNION ALL SELECT 'I7' AS field, min(I7) AS lo, max(I7) AS hi FROM train_filled
    UNION ALL SELECT 'I8' AS field, min(I8) AS lo, max(I8) AS hi FROM train_filled
    UNION ALL SELECT 'I9' AS field, min(I9) AS lo, max(I9) AS hi FROM train_filled
    UNION ALL SELECT 'I10' AS field, min(I10) AS lo, max(I10) AS hi FROM train_filled
    UNION ALL SELECT 'I11' AS field, min(I11) AS lo, max(I11) AS hi FROM train_filled
    UNION ALL SELECT 'I12' AS field, min(I12) AS lo, max(I12) AS hi FROM train_filled
    UNION ALL SELECT 'I13' AS field, min(I13) AS lo, max(I13) AS hi FROM train_filled
)
SELECT field, lo AS min, hi AS max FROM bounds
