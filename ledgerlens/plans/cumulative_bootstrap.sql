-- Lifetime count, sum and mean of transfers per (payer, payee).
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
),
raw AS (SELECT DISTINCT * FROM pix_transfers_raw),
typed AS (
    SELECT r.ID_FIM_A_FIM AS id_fim_a_fim,
           CASE p.tipo WHEN 'cpf' THEN p.cpf WHEN 'cnpj' THEN p.cnpj END AS pagador,
           CASE q.tipo WHEN 'cpf' THEN q.cpf WHEN 'cnpj' THEN q.cnpj END AS recebedor,
           r.CODIGO_CANAL_DISTRIBUICAO AS canal,
           r.CODIGO_SITUACAO_CONSOLIDADA_TRANSFERENCIA AS situacao,
           CASE WHEN regexp_full_match(trim(r.VALOR_TRANSACAO_FINANCEIRA), '[0-9]+([.,][0-9]{1,2})?')
                THEN CAST(replace(trim(r.VALOR_TRANSACAO_FINANCEIRA), ',', '.') AS DECIMAL(18, 2)) END AS valor,
           CASE WHEN regexp_full_match(trim(r.DATA_HORA_TRANSACAO_FINANCEIRA),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN CAST(regexp_extract(trim(r.DATA_HORA_TRANSACAO_FINANCEIRA), '^[0-9T:.-]{19}[0-9.]*', 0) AS TIMESTAMP)
                     + to_minutes(CAST(-180 - (CASE
                           WHEN trim(r.DATA_HORA_TRANSACAO_FINANCEIRA) LIKE '%Z' THEN 0
                           WHEN regexp_matches(trim(r.DATA_HORA_TRANSACAO_FINANCEIRA), '[+-][0-9]{2}:[0-9]{2}$')
                           THEN (CASE WHEN substr(right(trim(r.DATA_HORA_TRANSACAO_FINANCEIRA), 6), 1, 1) = '-' THEN -1 ELSE 1 END)
                                * (CAST(substr(right(trim(r.DATA_HORA_TRANSACAO_FINANCEIRA), 6), 2, 2) AS INTEGER) * 60
                                   + CAST(substr(right(trim(r.DATA_HORA_TRANSACAO_FINANCEIRA), 6), 5, 2) AS INTEGER))
                           ELSE -180 END) AS BIGINT)) END AS data_hora,
           CAST(strptime(r.anomesdia, '%Y%m%d') AS DATE) AS anomesdia
    FROM raw r
    LEFT JOIN norm p ON r.NUMERO_CPF_CNPJ_ORIGEM = p.texto
    LEFT JOIN norm q ON r.NUMERO_CPF_CNPJ_DESTINO = q.texto
),
transfers AS (
    SELECT id_fim_a_fim, pagador, recebedor, canal, valor, data_hora, anomesdia
    FROM typed
    WHERE pagador IS NOT NULL AND recebedor IS NOT NULL AND valor IS NOT NULL AND data_hora IS NOT NULL
      AND situacao = 'ACSC'
)
SELECT pagador, recebedor, count(*) AS quantia, CAST(sum(valor) AS DECIMAL(18, 2)) AS soma,
       CAST(sum(valor) AS DOUBLE) / count(*) AS media
FROM transfers GROUP BY 1, 2
