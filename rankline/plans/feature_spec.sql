-- Kind, exact cardinality and embedding width of every click feature.
WITH stacked AS (
    SELECT Id, Label, 'train' AS source, I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, C1, C2, C3, C4, C5, C6, C7, C8, C9, C10, C11, C12, C13, C14, C15, C16, C17, C18, C19, C20, C21, C22, C23, C24, C25, C26 FROM ctr_train
    UNION ALL
    SELECT Id, CAST(NULL AS INTEGER), 'test', I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, C1, C2, C3, C4, C5, C6, C7, C8, C9, C10, C11, C12, C13, C14, C15, C16, C17, C18, C19, C20, C21, C22, C23, C24, C25, C26 FROM ctr_test
), filled AS (
    SELECT Id, Label, source,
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
    FROM stacked
), card AS (
    SELECT 'C1' AS field, count(DISTINCT C1) AS card FROM filled
    UNION ALL SELECT 'C2' AS field, count(DISTINCT C2) AS card FROM filled
    UNION ALL SELECT 'C3' AS field, count(DISTINCT C3) AS card FROM filled
    UNION ALL SELECT 'C4' AS field, count(DISTINCT C4) AS card FROM filled
    UNION ALL SELECT 'C5' AS field, count(DISTINCT C5) AS card FROM filled
    UNION ALL SELECT 'C6' AS field, count(DISTINCT C6) AS card FROM filled
    UNION ALL SELECT 'C7' AS field, count(DISTINCT C7) AS card FROM filled
    UNION ALL SELECT 'C8' AS field, count(DISTINCT C8) AS card FROM filled
    UNION ALL SELECT 'C9' AS field, count(DISTINCT C9) AS card FROM filled
    UNION ALL SELECT 'C10' AS field, count(DISTINCT C10) AS card FROM filled
    UNION ALL SELECT 'C11' AS field, count(DISTINCT C11) AS card FROM filled
    UNION ALL SELECT 'C12' AS field, count(DISTINCT C12) AS card FROM filled
    UNION ALL SELECT 'C13' AS field, count(DISTINCT C13) AS card FROM filled
    UNION ALL SELECT 'C14' AS field, count(DISTINCT C14) AS card FROM filled
    UNION ALL SELECT 'C15' AS field, count(DISTINCT C15) AS card FROM filled
    UNION ALL SELECT 'C16' AS field, count(DISTINCT C16) AS card FROM filled
    UNION ALL SELECT 'C17' AS field, count(DISTINCT C17) AS card FROM filled
    UNION ALL SELECT 'C18' AS field, count(DISTINCT C18) AS card FROM filled
    UNION ALL SELECT 'C19' AS field, count(DISTINCT C19) AS card FROM filled
    UNION ALL SELECT 'C20' AS field, count(DISTINCT C20) AS card FROM filled
    UNION ALL SELECT 'C21' AS field, count(DISTINCT C21) AS card FROM filled
    UNION ALL SELECT 'C22' AS field, count(DISTINCT C22) AS card FROM filled
    UNION ALL SELECT 'C23' AS field, count(DISTINCT C23) AS card FROM filled
    UNION ALL SELECT 'C24' AS field, count(DISTINCT C24) AS card FROM filled
    UNION ALL SELECT 'C25' AS field, count(DISTINCT C25) AS card FROM filled
    UNION ALL SELECT 'C26' AS field, count(DISTINCT C26) AS card FROM filled
), kinds AS (
    SELECT 'I1' AS field, 'dense' AS kind
    UNION ALL SELECT 'I2' AS field, 'dense' AS kind
    UNION ALL SELECT 'I3' AS field, 'dense' AS kind
    UNION ALL SELECT 'I4' AS field, 'dense' AS kind
    UNION ALL SELECT 'I5' AS field, 'dense' AS kind
    UNION ALL SELECT 'I6' AS field, 'dense' AS kind
    UNION ALL SELECT 'I7' AS field, 'dense' AS kind
    UNION ALL SELECT 'I8' AS field, 'dense' AS kind
    UNION ALL SELECT 'I9' AS field, 'dense' AS kind
    UNION ALL SELECT 'I10' AS field, 'dense' AS kind
    UNION ALL SELECT 'I11' AS field, 'dense' AS kind
    UNION ALL SELECT 'I12' AS field, 'dense' AS kind
    UNION ALL SELECT 'I13' AS field, 'dense' AS kind
    UNION ALL SELECT 'C1', 'sparse'
    UNION ALL SELECT 'C2', 'sparse'
    UNION ALL SELECT 'C3', 'sparse'
    UNION ALL SELECT 'C4', 'sparse'
    UNION ALL SELECT 'C5', 'sparse'
    UNION ALL SELECT 'C6', 'sparse'
    UNION ALL SELECT 'C7', 'sparse'
    UNION ALL SELECT 'C8', 'sparse'
    UNION ALL SELECT 'C9', 'sparse'
    UNION ALL SELECT 'C10', 'sparse'
    UNION ALL SELECT 'C11', 'sparse'
    UNION ALL SELECT 'C12', 'sparse'
    UNION ALL SELECT 'C13', 'sparse'
    UNION ALL SELECT 'C14', 'sparse'
    UNION ALL SELECT 'C15', 'sparse'
    UNION ALL SELECT 'C16', 'sparse'
    UNION ALL SELECT 'C17', 'sparse'
    UNION ALL SELECT 'C18', 'sparse'
    UNION ALL SELECT 'C19', 'sparse'
    UNION ALL SELECT 'C20', 'sparse'
    UNION ALL SELECT 'C21', 'sparse'
    UNION ALL SELECT 'C22', 'sparse'
    UNION ALL SELECT 'C23', 'sparse'
    UNION ALL SELECT 'C24', 'sparse'
    UNION ALL SELECT 'C25', 'sparse'
    UNION ALL SELECT 'C26', 'sparse'
)
SELECT k.field, k.kind, CAST(c.card AS BIGINT) AS cardinality,
       CAST(CASE WHEN k.kind = 'sparse' THEN 10 END AS INTEGER) AS dim
FROM kinds k LEFT JOIN card c USING (field)
