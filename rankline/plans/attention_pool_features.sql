-- Softmax attention over the 28 pair vectors with logit sum_k (k + 1) p[k].
WITH r AS (
    SELECT Id, [list_transform(range(4), lambda k: sin(coalesce(('0x' || C1)::BIGINT, -1)::DOUBLE + 8 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C2)::BIGINT, -1)::DOUBLE + 16 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C3)::BIGINT, -1)::DOUBLE + 24 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C4)::BIGINT, -1)::DOUBLE + 32 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C5)::BIGINT, -1)::DOUBLE + 40 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C6)::BIGINT, -1)::DOUBLE + 48 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C7)::BIGINT, -1)::DOUBLE + 56 + k)), list_transform(range(4), lambda k: sin(coalesce(('0x' || C8)::BIGINT, -1)::DOUBLE + 64 + k))] AS e FROM ctr_train
), p AS (
    SELECT Id, [list_transform(range(4), lambda k: e[1][k + 1] * e[2][k + 1]), list_transform(range(4), lambda k: e[1][k + 1] * e[3][k + 1]), list_transform(range(4), lambda k: e[1][k + 1] * e[4][k + 1]), list_transform(range(4), lambda k: e[1][k + 1] * e[5][k + 1]), list_transform(range(4), lambda k: e[1][k + 1] * e[6][k + 1]), list_transform(range(4), lambda k: e[1][k + 1] * e[7][k + 1]), list_transform(range(4), lambda k: e[1][k + 1] * e[8][k + 1]), list_transform(range(4), lambda k: e[2][k + 1] * e[3][k + 1]), list_transform(range(4), lambda k: e[2][k + 1] * e[4][k + 1]), list_transform(range(4), lambda k: e[2][k + 1] * e[5][k + 1]), list_transform(range(4), lambda k: e[2][k + 1] * e[6][k + 1]), list_transform(range(4), lambda k: e[2][k + 1] * e[7][k + 1]), list_transform(range(4), lambda k: e[2][k + 1] * e[8][k + 1]), list_transform(range(4), lambda k: e[3][k + 1] * e[4][k + 1]), list_transform(range(4), lambda k: e[3][k + 1] * e[5][k + 1]), list_transform(range(4), lambda k: e[3][k + 1] * e[6][k + 1]), list_transform(range(4), lambda k: e[3][k + 1] * e[7][k + 1]), list_transform(range(4), lambda k: e[3][k + 1] * e[8][k + 1]), list_transform(range(4), lambda k: e[4][k + 1] * e[5][k + 1]), list_transform(range(4), lambda k: e[4][k + 1] * e[6][k + 1]), list_transform(range(4), lambda k: e[4][k + 1] * e[7][k + 1]), list_transform(range(4), lambda k: e[4][k + 1] * e[8][k + 1]), list_transform(range(4), lambda k: e[5][k + 1] * e[6][k + 1]), list_transform(range(4), lambda k: e[5][k + 1] * e[7][k + 1]), list_transform(range(4), lambda k: e[5][k + 1] * e[8][k + 1]), list_transform(range(4), lambda k: e[6][k + 1] * e[7][k + 1]), list_transform(range(4), lambda k: e[6][k + 1] * e[8][k + 1]), list_transform(range(4), lambda k: e[7][k + 1] * e[8][k + 1])] AS pairs FROM r
), z AS (
    SELECT Id, pairs, list_transform(pairs, lambda v: list_sum(list_transform(range(4), lambda k: (k + 1) * v[k + 1]))) AS z FROM p
), a AS (
    SELECT Id, pairs, list_transform(z, lambda x: exp(x - list_max(z))) AS ez FROM z
)
SELECT Id, list_transform(range(4), lambda k: list_sum(list_transform(range(28), lambda i: ez[i + 1] * pairs[i + 1][k + 1])) / list_sum(ez)) AS pooled
FROM a
