-- Validation when the seeded per-row draw, as a fraction of 2^60, is below 0.2.
SELECT Id, CASE WHEN ('0x' || substr(md5(concat_ws('|', '3', 'split-draw', CAST(Id AS VARCHAR))), 1, 15))::BIGINT / 1152921504606846976.0 < 0.2 THEN 'validation' ELSE 'train' END AS split
FROM ctr_train
