-- Every distinct payer/payee tax id text with its normalized digits, kind
-- and the number of rows it appears in (twice if in both columns).
WITH texts AS (
    SELECT DISTINCT texto FROM (
        SELECT NUMERO_CPF_CNPJ_ORIGEM AS texto FROM pix_transfers_raw
        UNION ALL SELECT NUMERO_CPF_CNPJ_DESTINO FROM pix_transfers_raw
    ) WHERE texto IS NOT NULL
),
cand AS (
    SELECT texto,
           CASE WHEN regexp_full_match(d, '[0-9]{1,11}') THEN lpad(d, 11, '0') END AS cpf,
           CASE WHEN regexp_full_match(d, '[0-9]{1,14}') THEN lpad(d, 14, '0') END AS cnpj
    FROM (SELECT texto, regexp_replace(texto, '[./ -]', '', 'g') AS d FROM texts)
),
checks AS (
    SELECT *,
           (list_sum(list_transform(range(1, 10), lambda i: CAST(substr(cpf, i, 1) AS INTEGER) * (11 - i))) * 10) % 11 AS c1,
           (list_sum(list_transform(range(1, 11), lambda i: CAST(substr(cpf, i, 1) AS INTEGER) * (12 - i))) * 10) % 11 AS c2,
           list_sum(list_transform(range(1, 13), lambda i: CAST(substr(cnpj, i, 1) AS INTEGER) * [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i])) % 11 AS k1,
           list_sum(list_transform(range(1, 14), lambda i: CAST(substr(cnpj, i, 1) AS INTEGER) * [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i])) % 11 AS k2
    FROM cand
),
norm AS (
    SELECT texto,
           CASE WHEN cpf IS NOT NULL AND (CASE WHEN c1 = 10 THEN 0 ELSE c1 END) = CAST(substr(cpf, 10, 1) AS INTEGER)
                     AND (CASE WHEN c2 = 10 THEN 0 ELSE c2 END) = CAST(substr(cpf, 11, 1) AS INTEGER) THEN 'cpf'
                WHEN cnpj IS NOT NULL AND (CASE WHEN k1 < 2 THEN 0 ELSE 11 - k1 END) = CAST(substr(cnpj, 13, 1) AS INTEGER)
                     AND (CASE WHEN k2 < 2 THEN 0 ELSE 11 - k2 END) = CAST(substr(cnpj, 14, 1) AS INTEGER) THEN 'cnpj'
                ELSE 'invalido' END AS tipo,
           cpf, cnpj
    FROM checks
)
SELECT n.texto, CASE n.tipo WHEN 'cpf' THEN n.cpf WHEN 'cnpj' THEN n.cnpj END AS normalizado, n.tipo,
       o.ocorrencias
FROM norm n JOIN (
    SELECT texto, count(*) AS ocorrencias FROM (
        SELECT NUMERO_CPF_CNPJ_ORIGEM AS texto FROM pix_transfers_raw
        UNION ALL SELECT NUMERO_CPF_CNPJ_DESTINO FROM pix_transfers_raw
    ) WHERE texto IS NOT NULL GROUP BY texto
) o ON n.texto = o.texto
