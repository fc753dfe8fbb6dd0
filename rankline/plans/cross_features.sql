-- Two crossing layers x_l = x0 (x_(l-1) . w_l) + 0.1 + b_l + x_(l-1), w_l[j] = cos(l + j), b_l[j] = 0.01 j.
WITH x AS (SELECT Id, [coalesce(('0x' || C1)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C2)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C3)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C4)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C5)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C6)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C7)::BIGINT::DOUBLE / 4294967296.0, 0.0), coalesce(('0x' || C8)::BIGINT::DOUBLE / 4294967296.0, 0.0)] AS x0 FROM ctr_train), l1 AS (
    SELECT Id, x0, list_transform(range(8), lambda j: x0[j + 1] * list_sum(list_transform(range(8), lambda i: x0[i + 1] * cos(1 + i + 1))) + 0.1 + 0.01 * (j + 1) + x0[j + 1]) AS x1 FROM x
)
SELECT Id, x1, list_transform(range(8), lambda j: x0[j + 1] * list_sum(list_transform(range(8), lambda i: x1[i + 1] * cos(2 + i + 1))) + 0.1 + 0.01 * (j + 1) + x1[j + 1]) AS x2 FROM l1
