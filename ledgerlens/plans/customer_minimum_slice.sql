-- Count, sum, mean and median of amounts per client and segment x 7/30-day
-- window x night/weekend/all cell, as of 2024-07-01.
WITH eligible AS (
    SELECT r.client_id, r.valor, CAST(r.data_transacao AS TIMESTAMP) AS t,
           COALESCE(s.subproduto, 'erro') AS subproduto
    FROM card_txn_raw r
    LEFT JOIN product_segments s ON r.produto_origem = s.produto_origem
    WHERE r.client_id IS NOT NULL AND r.status_transacao IN ('00', '10', '11', '85')
),
aged AS (SELECT *, date_diff('day', CAST(t AS DATE), DATE '2024-07-01') AS age FROM eligible),
segs(seg) AS (VALUES ('debitoComAutenticacao'), ('debitoSemAutenticacao'), ('contactlessSemAutentificacao'), ('geral')),
wins(janela, n) AS (VALUES ('ultimos7Dias', 7), ('ultimos30Dias', 30)),
pers(periodo) AS (VALUES ('noturno'), ('finalSemana'), ('geral')),
cells AS (
    SELECT a.client_id, s.seg AS subproduto, w.janela, p.periodo, a.valor
    FROM aged a
    JOIN segs s ON s.seg = 'geral' OR s.seg = a.subproduto
    JOIN wins w ON a.age BETWEEN 0 AND w.n
    JOIN pers p ON CASE p.periodo
        WHEN 'noturno' THEN hour(a.t) >= 22 OR hour(a.t) < 6
        WHEN 'finalSemana' THEN dayofweek(a.t) IN (0, 6)
        ELSE TRUE END
)
SELECT client_id, subproduto, janela, periodo,
       count(valor) AS countValor,
       CAST(sum(valor) AS BIGINT) AS somaValor,
       avg(valor) AS mediaValor,
       quantile_cont(valor, 0.5) AS medianaValor
FROM cells
GROUP BY client_id, subproduto, janela, periodo
