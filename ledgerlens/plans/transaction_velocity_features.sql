-- Per card transaction, as first delivered: what its client had paid before that instant.
WITH kept AS (
    SELECT id_transacao, client_id, destino, valor, CAST(data_transacao AS TIMESTAMP) AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY id_transacao ORDER BY data_carga, status_transacao NULLS LAST) AS place FROM card_txn_raw)
    WHERE place = 1 AND client_id IS NOT NULL AND status_transacao IN ('00', '10', '11', '85')
      AND TRY_CAST(data_transacao AS TIMESTAMP) IS NOT NULL
),
pairs AS (
    SELECT a.id_transacao, b.t AS before, b.valor, b.destino = a.destino AS same, a.t
    FROM kept a LEFT JOIN kept b ON a.client_id = b.client_id AND b.t < a.t
),
found AS (
    SELECT id_transacao,
           count(*) FILTER (before >= t - INTERVAL 24 HOUR) AS n1, coalesce(sum(valor) FILTER (before >= t - INTERVAL 24 HOUR), 0) AS s1,
           count(*) FILTER (before >= t - INTERVAL 168 HOUR) AS n7, coalesce(sum(valor) FILTER (before >= t - INTERVAL 168 HOUR), 0) AS s7,
           count(*) FILTER (before >= t - INTERVAL 720 HOUR) AS n30, coalesce(sum(valor) FILTER (before >= t - INTERVAL 720 HOUR), 0) AS s30,
           CAST(floor((epoch_us(any_value(t)) - epoch_us(max(before))) / 1000000) AS BIGINT) AS pause,
           coalesce(bool_or(same), false) AS met
    FROM pairs GROUP BY id_transacao
)
SELECT id_transacao, client_id, t AS data_transacao, valor,
       n1 AS ultimos1Dias_transacoes, s1 AS ultimos1Dias_somaValor, n7 AS ultimos7Dias_transacoes, s7 AS ultimos7Dias_somaValor,
       n30 AS ultimos30Dias_transacoes, s30 AS ultimos30Dias_somaValor, pause AS segundosDesdeAnterior,
       CASE WHEN destino IS NOT NULL THEN NOT met END AS estabelecimentoNovo
FROM kept JOIN found USING (id_transacao)
