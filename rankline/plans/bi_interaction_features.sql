-- 0.5 ((sum of vectors)^2 - sum of squared vectors), element-wise.
WITH r AS (
    SELECT Id, [list_transform(range(4), lambda k: sin(coalesce(('0x' || C1)::BIGINT, -1)::DOUBLE + 8 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C2)::BIGINT, -1)::DOUBLE + 16 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C3)::BIGINT, -1)::DOUBLE + 24 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C4)::BIGINT, -1)::DOUBLE + 32 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C5)::BIGINT, -1)::DOUBLE + 40 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C6)::BIGINT, -1)::DOUBLE + 48 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C7)::BIGINT, -1)::DOUBLE + 56 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C8)::BIGINT, -1)::DOUBLE + 64 + k))] AS e FROM ctr_train
)
SELECT Id, list_transform(range(4), lambda k: 0.5 * (pow(list_sum(list_transform(e, lambda v: v[k + 1])), 2)
       - list_sum(list_transform(e, lambda v: v[k + 1] * v[k + 1])))) AS bi FROM r
