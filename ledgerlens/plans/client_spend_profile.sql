-- The 32 card metrics per client over every eligible transaction.
WITH eligible AS (
    SELECT r.client_id, r.destino AS estabelecimento, r.valor, CAST(r.data_transacao AS TIMESTAMP) AS t
    FROM card_txn_raw r
    WHERE r.client_id IS NOT NULL AND r.status_transacao IN ('00', '10', '11', '85')
)
SELECT client_id,
       count(DISTINCT estabelecimento) AS countDistinctEstabelecimento,
       max(t) AS maximoDataTransacao,
       min(t) AS minimoDataTransacao,
       max(valor) AS maximoValor,
       min(valor) AS minimoValor,
       CAST(count(*) FILTER (WHERE valor BETWEEN 0 AND 500) AS BIGINT) AS cluster0A500Valor,
       CAST(count(*) FILTER (WHERE valor BETWEEN 500 AND 1000) AS BIGINT) AS cluster500A1000Valor,
       CAST(count(*) FILTER (WHERE valor BETWEEN 1000 AND 2000) AS BIGINT) AS cluster1000A2000Valor,
       CAST(count(*) FILTER (WHERE valor BETWEEN 2000 AND 3000) AS BIGINT) AS cluster2000A3000Valor,
       CAST(count(*) FILTER (WHERE valor BETWEEN 3000 AND 5000) AS BIGINT) AS cluster3000A5000Valor,
       CAST(count(*) FILTER (WHERE valor BETWEEN 5000 AND 7000) AS BIGINT) AS cluster5000A7000Valor,
       CAST(count(*) FILTER (WHERE valor BETWEEN 7000 AND 10000) AS BIGINT) AS cluster7000A10000Valor,
       CAST(count(*) FILTER (WHERE valor > 10000) AS BIGINT) AS clusterAcima10000Valor,
       CAST(sum(valor) AS BIGINT) AS somaValor,
       avg(valor) AS mediaValor,
       count(valor) AS countValor,
       stddev_samp(valor) AS desvioPadraoValor,
       quantile_cont(valor, 0.5) AS medianaValor,
       quantile_cont(valor, 0.1) AS d1Valor,
       quantile_cont(valor, 0.2) AS d2Valor,
       quantile_cont(valor, 0.3) AS d3Valor,
       quantile_cont(valor, 0.4) AS d4Valor,
       quantile_cont(valor, 0.5) AS d5Valor,
       quantile_cont(valor, 0.6) AS d6Valor,
       quantile_cont(valor, 0.7) AS d7Valor,
       quantile_cont(valor, 0.8) AS d8Valor,
       quantile_cont(valor, 0.9) AS d9Valor,
       quantile_cont(valor, 1.0) AS d10Valor,
       quantile_cont(valor, 0.25) AS q1Valor,
       quantile_cont(valor, 0.5) AS q2Valor,
       quantile_cont(valor, 0.75) AS q3Valor,
       quantile_cont(valor, 1.0) AS q4Valor
FROM eligible
GROUP BY client_id
