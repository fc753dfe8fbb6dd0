-- Rows ordered by the seeded epoch draw; position p goes to shard p mod 8,
-- batch (p div 8) div 16 and offset (p div 8) mod 16.
WITH r AS (
    SELECT Id, row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws('|', '42', 'batches-0', CAST(Id AS VARCHAR))), 1, 15))::BIGINT, Id) - 1 AS p FROM ctr_train
)
SELECT Id, CAST(p % 8 AS INTEGER) AS shard, CAST((p // 8) // 16 AS BIGINT) AS batch,
       CAST((p // 8) % 16 AS INTEGER) AS pos
FROM r
