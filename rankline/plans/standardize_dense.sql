-- Numeric columns standardised with their population mean and variance, eps 1e-5.
WITH m AS (
    SELECT 'I1' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I1 IS NULL OR isnan(I1) THEN 0.0 ELSE I1 END AS v FROM ctr_train)
    UNION ALL SELECT 'I2' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I2 IS NULL OR isnan(I2) THEN 0.0 ELSE I2 END AS v FROM ctr_train)
    UNION ALL SELECT 'I3' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I3 IS NULL OR isnan(I3) THEN 0.0 ELSE I3 END AS v FROM ctr_train)
    UNION ALL SELECT 'I4' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I4 IS NULL OR isnan(I4) THEN 0.0 ELSE I4 END AS v FROM ctr_train)
    UNION ALL SELECT 'I5' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I5 IS NULL OR isnan(I5) THEN 0.0 ELSE I5 END AS v FROM ctr_train)
    UNION ALL SELECT 'I6' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I6 IS NULL OR isnan(I6) THEN 0.0 ELSE I6 END AS v FROM ctr_train)
    UNION ALL SELECT 'I7' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I7 IS NULL OR isnan(I7) THEN 0.0 ELSE I7 END AS v FROM ctr_train)
    UNION ALL SELECT 'I8' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I8 IS NULL OR isnan(I8) THEN 0.0 ELSE I8 END AS v FROM ctr_train)
    UNION ALL SELECT 'I9' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I9 IS NULL OR isnan(I9) THEN 0.0 ELSE I9 END AS v FROM ctr_train)
    UNION ALL SELECT 'I10' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I10 IS NULL OR isnan(I10) THEN 0.0 ELSE I10 END AS v FROM ctr_train)
    UNION ALL SELECT 'I11' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I11 IS NULL OR isnan(I11) THEN 0.0 ELSE I11 END AS v FROM ctr_train)
    UNION ALL SELECT 'I12' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I12 IS NULL OR isnan(I12) THEN 0.0 ELSE I12 END AS v FROM ctr_train)
    UNION ALL SELECT 'I13' AS field, avg(v) AS mean, var_pop(v) AS var FROM (SELECT CASE WHEN I13 IS NULL OR isnan(I13) THEN 0.0 ELSE I13 END AS v FROM ctr_train)
)
SELECT t.Id,
       ((CASE WHEN t.I1 IS NULL OR isnan(t.I1) THEN 0.0 ELSE t.I1 END) - m_I1.mean) / sqrt(m_I1.var + 0.00001) AS I1,
       ((CASE WHEN t.I2 IS NULL OR isnan(t.I2) THEN 0.0 ELSE t.I2 END) - m_I2.mean) / sqrt(m_I2.var + 0.00001) AS I2,
       ((CASE WHEN t.I3 IS NULL OR isnan(t.I3) THEN 0.0 ELSE t.I3 END) - m_I3.mean) / sqrt(m_I3.var + 0.00001) AS I3,
       ((CASE WHEN t.I4 IS NULL OR isnan(t.I4) THEN 0.0 ELSE t.I4 END) - m_I4.mean) / sqrt(m_I4.var + 0.00001) AS I4,
       ((CASE WHEN t.I5 IS NULL OR isnan(t.I5) THEN 0.0 ELSE t.I5 END) - m_I5.mean) / sqrt(m_I5.var + 0.00001) AS I5,
       ((CASE WHEN t.I6 IS NULL OR isnan(t.I6) THEN 0.0 ELSE t.I6 END) - m_I6.mean) / sqrt(m_I6.var + 0.00001) AS I6,
       ((CASE WHEN t.I7 IS NULL OR isnan(t.I7) THEN 0.0 ELSE t.I7 END) - m_I7.mean) / sqrt(m_I7.var + 0.00001) AS I7,
       ((CASE WHEN t.I8 IS NULL OR isnan(t.I8) THEN 0.0 ELSE t.I8 END) - m_I8.mean) / sqrt(m_I8.var + 0.00001) AS I8,
       ((CASE WHEN t.I9 IS NULL OR isnan(t.I9) THEN 0.0 ELSE t.I9 END) - m_I9.mean) / sqrt(m_I9.var + 0.00001) AS I9,
       ((CASE WHEN t.I10 IS NULL OR isnan(t.I10) THEN 0.0 ELSE t.I10 END) - m_I10.mean) / sqrt(m_I10.var + 0.00001) AS I10,
       ((CASE WHEN t.I11 IS NULL OR isnan(t.I11) THEN 0.0 ELSE t.I11 END) - m_I11.mean) / sqrt(m_I11.var + 0.00001) AS I11,
       ((CASE WHEN t.I12 IS NULL OR isnan(t.I12) THEN 0.0 ELSE t.I12 END) - m_I12.mean) / sqrt(m_I12.var + 0.00001) AS I12,
       ((CASE WHEN t.I13 IS NULL OR isnan(t.I13) THEN 0.0 ELSE t.I13 END) - m_I13.mean) / sqrt(m_I13.var + 0.00001) AS I13
FROM ctr_train t
JOIN m m_I1 ON m_I1.field = 'I1'
JOIN m m_I2 ON m_I2.field = 'I2'
JOIN m m_I3 ON m_I3.field = 'I3'
JOIN m m_I4 ON m_I4.field = 'I4'
JOIN m m_I5 ON m_I5.field = 'I5'
JOIN m m_I6 ON m_I6.field = 'I6'
JOIN m m_I7 ON m_I7.field = 'I7'
JOIN m m_I8 ON m_I8.field = 'I8'
JOIN m m_I9 ON m_I9.field = 'I9'
JOIN m m_I10 ON m_I10.field = 'I10'
JOIN m m_I11 ON m_I11.field = 'I11'
JOIN m m_I12 ON m_I12.field = 'I12'
JOIN m m_I13 ON m_I13.field = 'I13'
