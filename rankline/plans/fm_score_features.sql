-- Factorisation machine with w0 = 0.5, w_j = 1/j and V[j][k] = sin(j + k), j = 1..8, k = 0..3.
WITH x AS (SELECT Id, [coalesce(('0x' || C1)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C2)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C3)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C4)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C5)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C6)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C7)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C8)::BIGINT::DOUBLE / 4294967296.0, 0.0)] AS x FROM ctr_train)
SELECT Id, 0.5 + list_sum(list_transform(range(8), lambda j: x[j + 1] / (j + 1)))
       + 0.5 * list_sum(list_transform(range(4), lambda k:
             pow(list_sum(list_transform(range(8), lambda j: x[j + 1] * sin(j + 1 + k))), 2)
             - list_sum(list_transform(range(8), lambda j: x[j + 1] * x[j + 1] * sin(j + 1 + k) * sin(j + 1 + k))))) AS fm
FROM x
