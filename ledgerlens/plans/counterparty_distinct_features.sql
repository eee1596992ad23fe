-- Distinct merchants per client (segment x window x diurno/noturno/geral)
-- and distinct clients per merchant (segment x window), as of 2024-07-01.
WITH e AS (
    SELECT r.client_id, r.destino, CAST(r.data_transacao AS TIMESTAMP) AS t,
           COALESCE(s.subproduto, 'erro') AS subproduto
    FROM card_txn_raw r
    LEFT JOIN product_segments s ON r.produto_origem = s.produto_origem
    WHERE r.client_id IS NOT NULL AND r.status_transacao IN ('00', '10', '11', '85')
),
aged AS (SELECT *, date_diff('day', CAST(t AS DATE), DATE '2024-07-01') AS age FROM e),
segs(seg) AS (VALUES ('debitoComAutenticacao'), ('debitoSemAutenticacao'), ('contactlessSemAutentificacao'), ('geral')),
wins(janela, n) AS (VALUES ('ultimos7Dias', 7), ('ultimos30Dias', 30), ('ultimos90Dias', 90),
                           ('ultimos180Dias', 180), ('ultimos270Dias', 270), ('ultimos365Dias', 365)),
pers(periodo) AS (VALUES ('diurno'), ('noturno'), ('geral')),
base AS (
    SELECT a.*, s.seg, w.janela
    FROM aged a
    JOIN segs s ON s.seg = 'geral' OR s.seg = a.subproduto
    JOIN wins w ON a.age BETWEEN 0 AND w.n
)
SELECT 'cliente' AS visao, client_id AS chave, seg AS subproduto, janela, p.periodo,
       count(DISTINCT destino) AS countDistinctContraparte
FROM base JOIN pers p ON CASE p.periodo
    WHEN 'diurno' THEN hour(t) BETWEEN 6 AND 21
    WHEN 'noturno' THEN hour(t) >= 22 OR hour(t) < 6
    ELSE TRUE END
GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT 'estabelecimento', destino, seg, janela, 'geral', count(DISTINCT client_id)
FROM base WHERE destino IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
