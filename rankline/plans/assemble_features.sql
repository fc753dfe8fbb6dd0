-- Prepared rows packed as one numeric and one categorical-id array.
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
), vals AS (
    SELECT DISTINCT 'C1' AS field, C1 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C2' AS field, C2 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C3' AS field, C3 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C4' AS field, C4 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C5' AS field, C5 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C6' AS field, C6 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C7' AS field, C7 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C8' AS field, C8 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C9' AS field, C9 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C10' AS field, C10 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C11' AS field, C11 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C12' AS field, C12 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C13' AS field, C13 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C14' AS field, C14 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C15' AS field, C15 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C16' AS field, C16 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C17' AS field, C17 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C18' AS field, C18 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C19' AS field, C19 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C20' AS field, C20 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C21' AS field, C21 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C22' AS field, C22 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C23' AS field, C23 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C24' AS field, C24 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C25' AS field, C25 AS value FROM filled
    UNION ALL SELECT DISTINCT 'C26' AS field, C26 AS value FROM filled
), vocab AS (
    SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS BIGINT) AS id FROM vals
), bounds AS (
    SELECT 'I1' AS field, min(I1) AS lo, max(I1) AS hi FROM filled
    UNION ALL SELECT 'I2' AS field, min(I2) AS lo, max(I2) AS hi FROM filled
    UNION ALL SELECT 'I3' AS field, min(I3) AS lo, max(I3) AS hi FROM filled
    UNION ALL SELECT 'I4' AS field, min(I4) AS lo, max(I4) AS hi FROM filled
    UNION ALL SELECT 'I5' AS field, min(I5) AS lo, max(I5) AS hi FROM filled
    UNION ALL SELECT 'I6' AS field, min(I6) AS lo, max(I6) AS hi FROM filled
    UNION ALL SELECT 'I7' AS field, min(I7) AS lo, max(I7) AS hi FROM filled
    UNION ALL SELECT 'I8' AS field, min(I8) AS lo, max(I8) AS hi FROM filled
    UNION ALL SELECT 'I9' AS field, min(I9) AS lo, max(I9) AS hi FROM filled
    UNION ALL SELECT 'I10' AS field, min(I10) AS lo, max(I10) AS hi FROM filled
    UNION ALL SELECT 'I11' AS field, min(I11) AS lo, max(I11) AS hi FROM filled
    UNION ALL SELECT 'I12' AS field, min(I12) AS lo, max(I12) AS hi FROM filled
    UNION ALL SELECT 'I13' AS field, min(I13) AS lo, max(I13) AS hi FROM filled
), ranked AS (
    SELECT Id, row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws('|', '3', 'split', CAST(Id AS VARCHAR))), 1, 15))::BIGINT, Id) - 1 AS pos FROM ctr_train
), n AS (SELECT count(*) AS n FROM ctr_train), prepared AS (
SELECT f.Id,
       CASE WHEN f.source = 'test' THEN 'test'
            WHEN r.pos < ceil(0.2 * (SELECT n FROM n)) THEN 'validation' ELSE 'train' END AS split,
       f.Label,
       CASE WHEN b_I1.hi = b_I1.lo THEN 0.0 ELSE (f.I1 - b_I1.lo) / (b_I1.hi - b_I1.lo) END AS I1,
       CASE WHEN b_I2.hi = b_I2.lo THEN 0.0 ELSE (f.I2 - b_I2.lo) / (b_I2.hi - b_I2.lo) END AS I2,
       CASE WHEN b_I3.hi = b_I3.lo THEN 0.0 ELSE (f.I3 - b_I3.lo) / (b_I3.hi - b_I3.lo) END AS I3,
       CASE WHEN b_I4.hi = b_I4.lo THEN 0.0 ELSE (f.I4 - b_I4.lo) / (b_I4.hi - b_I4.lo) END AS I4,
       CASE WHEN b_I5.hi = b_I5.lo THEN 0.0 ELSE (f.I5 - b_I5.lo) / (b_I5.hi - b_I5.lo) END AS I5,
       CASE WHEN b_I6.hi = b_I6.lo THEN 0.0 ELSE (f.I6 - b_I6.lo) / (b_I6.hi - b_I6.lo) END AS I6,
       CASE WHEN b_I7.hi = b_I7.lo THEN 0.0 ELSE (f.I7 - b_I7.lo) / (b_I7.hi - b_I7.lo) END AS I7,
       CASE WHEN b_I8.hi = b_I8.lo THEN 0.0 ELSE (f.I8 - b_I8.lo) / (b_I8.hi - b_I8.lo) END AS I8,
       CASE WHEN b_I9.hi = b_I9.lo THEN 0.0 ELSE (f.I9 - b_I9.lo) / (b_I9.hi - b_I9.lo) END AS I9,
       CASE WHEN b_I10.hi = b_I10.lo THEN 0.0 ELSE (f.I10 - b_I10.lo) / (b_I10.hi - b_I10.lo) END AS I10,
       CASE WHEN b_I11.hi = b_I11.lo THEN 0.0 ELSE (f.I11 - b_I11.lo) / (b_I11.hi - b_I11.lo) END AS I11,
       CASE WHEN b_I12.hi = b_I12.lo THEN 0.0 ELSE (f.I12 - b_I12.lo) / (b_I12.hi - b_I12.lo) END AS I12,
       CASE WHEN b_I13.hi = b_I13.lo THEN 0.0 ELSE (f.I13 - b_I13.lo) / (b_I13.hi - b_I13.lo) END AS I13,
       v_C1.id AS C1,
       v_C2.id AS C2,
       v_C3.id AS C3,
       v_C4.id AS C4,
       v_C5.id AS C5,
       v_C6.id AS C6,
       v_C7.id AS C7,
       v_C8.id AS C8,
       v_C9.id AS C9,
       v_C10.id AS C10,
       v_C11.id AS C11,
       v_C12.id AS C12,
       v_C13.id AS C13,
       v_C14.id AS C14,
       v_C15.id AS C15,
       v_C16.id AS C16,
       v_C17.id AS C17,
       v_C18.id AS C18,
       v_C19.id AS C19,
       v_C20.id AS C20,
       v_C21.id AS C21,
       v_C22.id AS C22,
       v_C23.id AS C23,
       v_C24.id AS C24,
       v_C25.id AS C25,
       v_C26.id AS C26
FROM filled f
LEFT JOIN ranked r ON r.Id = f.Id AND f.source = 'train'
JOIN bounds b_I1 ON b_I1.field = 'I1'
JOIN bounds b_I2 ON b_I2.field = 'I2'
JOIN bounds b_I3 ON b_I3.field = 'I3'
JOIN bounds b_I4 ON b_I4.field = 'I4'
JOIN bounds b_I5 ON b_I5.field = 'I5'
JOIN bounds b_I6 ON b_I6.field = 'I6'
JOIN bounds b_I7 ON b_I7.field = 'I7'
JOIN bounds b_I8 ON b_I8.field = 'I8'
JOIN bounds b_I9 ON b_I9.field = 'I9'
JOIN bounds b_I10 ON b_I10.field = 'I10'
JOIN bounds b_I11 ON b_I11.field = 'I11'
JOIN bounds b_I12 ON b_I12.field = 'I12'
JOIN bounds b_I13 ON b_I13.field = 'I13'
LEFT JOIN vocab v_C1 ON v_C1.field = 'C1' AND v_C1.value = f.C1
LEFT JOIN vocab v_C2 ON v_C2.field = 'C2' AND v_C2.value = f.C2
LEFT JOIN vocab v_C3 ON v_C3.field = 'C3' AND v_C3.value = f.C3
LEFT JOIN vocab v_C4 ON v_C4.field = 'C4' AND v_C4.value = f.C4
LEFT JOIN vocab v_C5 ON v_C5.field = 'C5' AND v_C5.value = f.C5
LEFT JOIN vocab v_C6 ON v_C6.field = 'C6' AND v_C6.value = f.C6
LEFT JOIN vocab v_C7 ON v_C7.field = 'C7' AND v_C7.value = f.C7
LEFT JOIN vocab v_C8 ON v_C8.field = 'C8' AND v_C8.value = f.C8
LEFT JOIN vocab v_C9 ON v_C9.field = 'C9' AND v_C9.value = f.C9
LEFT JOIN vocab v_C10 ON v_C10.field = 'C10' AND v_C10.value = f.C10
LEFT JOIN vocab v_C11 ON v_C11.field = 'C11' AND v_C11.value = f.C11
LEFT JOIN vocab v_C12 ON v_C12.field = 'C12' AND v_C12.value = f.C12
LEFT JOIN vocab v_C13 ON v_C13.field = 'C13' AND v_C13.value = f.C13
LEFT JOIN vocab v_C14 ON v_C14.field = 'C14' AND v_C14.value = f.C14
LEFT JOIN vocab v_C15 ON v_C15.field = 'C15' AND v_C15.value = f.C15
LEFT JOIN vocab v_C16 ON v_C16.field = 'C16' AND v_C16.value = f.C16
LEFT JOIN vocab v_C17 ON v_C17.field = 'C17' AND v_C17.value = f.C17
LEFT JOIN vocab v_C18 ON v_C18.field = 'C18' AND v_C18.value = f.C18
LEFT JOIN vocab v_C19 ON v_C19.field = 'C19' AND v_C19.value = f.C19
LEFT JOIN vocab v_C20 ON v_C20.field = 'C20' AND v_C20.value = f.C20
LEFT JOIN vocab v_C21 ON v_C21.field = 'C21' AND v_C21.value = f.C21
LEFT JOIN vocab v_C22 ON v_C22.field = 'C22' AND v_C22.value = f.C22
LEFT JOIN vocab v_C23 ON v_C23.field = 'C23' AND v_C23.value = f.C23
LEFT JOIN vocab v_C24 ON v_C24.field = 'C24' AND v_C24.value = f.C24
LEFT JOIN vocab v_C25 ON v_C25.field = 'C25' AND v_C25.value = f.C25
LEFT JOIN vocab v_C26 ON v_C26.field = 'C26' AND v_C26.value = f.C26
)
SELECT Id, split, [I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13] AS dense, [C1, C2, C3, C4, C5, C6, C7, C8, C9, C10, C11, C12, C13, C14, C15, C16, C17, C18, C19, C20, C21, C22, C23, C24, C25, C26] AS sparse, Label AS label FROM prepared
