-- Client-merchant feature cube as of 2024-07-01: 32 metrics per (client, merchant) and
-- segment x window cell (period 'geral'), from eligible card rows with a merchant.
WITH eligible AS (
    SELECT r.client_id,
           r.destino AS estabelecimento,
           r.valor,
           CAST(r.data_transacao AS TIMESTAMP) AS t,
           COALESCE(s.subproduto, 'erro') AS subproduto
    FROM card_txn_raw r
    LEFT JOIN product_segments s ON r.produto_origem = s.produto_origem
    WHERE r.client_id IS NOT NULL
      AND r.status_transacao IN ('00', '10', '11', '85')
      AND r.destino IS NOT NULL
),
aged AS (
    SELECT *, date_diff('day', CAST(t AS DATE), DATE '2024-07-01') AS age
    FROM eligible
),
segs(seg) AS (VALUES ('debitoComAutenticacao'), ('debitoSemAutenticacao'), ('contactlessSemAutentificacao'), ('geral')),
wins(janela, n) AS (VALUES ('ultimos7Dias', 7), ('ultimos30Dias', 30), ('ultimos90Dias', 90),
                           ('ultimos180Dias', 180), ('ultimos270Dias', 270), ('ultimos365Dias', 365)),
pers(periodo) AS (VALUES ('geral')),
cells AS (
SELECT a.client_id, s.seg AS subproduto, w.janela, p.periodo, a.estabelecimento, a.valor, a.t
FROM aged a
JOIN segs s ON s.seg = 'geral' OR s.seg = a.subproduto
JOIN wins w ON a.age BETWEEN 0 AND w.n
JOIN pers p ON CASE p.periodo
    WHEN 'diurno' THEN hour(a.t) BETWEEN 6 AND 21
    WHEN 'noturno' THEN hour(a.t) >= 22 OR hour(a.t) < 6
    WHEN 'finalSemana' THEN dayofweek(a.t) IN (0, 6)
    WHEN 'dia1A8' THEN day(a.t) BETWEEN 1 AND 8
    WHEN 'dia9A16' THEN day(a.t) BETWEEN 9 AND 16
    WHEN 'dia17A24' THEN day(a.t) BETWEEN 17 AND 24
    WHEN 'dia25A31' THEN day(a.t) BETWEEN 25 AND 31
    ELSE TRUE END
)
SELECT client_id, estabelecimento, subproduto, janela, periodo,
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
FROM cells
GROUP BY client_id, estabelecimento, subproduto, janela, periodo
