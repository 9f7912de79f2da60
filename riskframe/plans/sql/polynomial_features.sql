WITH exponents AS (
    SELECT [a, b, c, d] AS powers
    FROM range(4) AS first(a), range(4) AS second(b), range(4) AS third(c), range(4) AS fourth(d)
    WHERE a + b + c + d IN (2, 3)
), factors AS (
    SELECT sk_id_curr, ['days_birth', 'ext_score_1', 'ext_score_2', 'ext_score_3'] AS names,
           [if(isfinite(x), x, 0) FOR x IN [days_birth, ext_score_1, ext_score_2, ext_score_3]] AS numbers
    FROM application_train
)
SELECT sk_id_curr,
       array_to_string([names[i] || if(p > 1, '^' || p, '') FOR p, i IN powers IF p > 0], ' ') AS term,
       list_product([numbers[i] ^ p FOR p, i IN powers]) AS term_value,
       list_max(powers) = 1 AS interaction_only
FROM factors, exponents
