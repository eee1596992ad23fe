-- Rows entering and leaving each snapshot rule, in order.
WITH r AS (
    SELECT c.client_id, c.status_transacao, s.subproduto
    FROM card_txn_raw c LEFT JOIN product_segments s ON c.produto_origem = s.produto_origem
),
n AS (
    SELECT count(*) AS n0,
           count(*) FILTER (WHERE client_id IS NOT NULL) AS n1,
           count(*) FILTER (WHERE client_id IS NOT NULL AND status_transacao IN ('00', '10', '11', '85')) AS n2,
           count(*) FILTER (WHERE client_id IS NOT NULL AND status_transacao IN ('00', '10', '11', '85')
                            AND subproduto IS NULL) AS erro
    FROM r
)
SELECT 'remove_nulls' AS regra, n0 AS entrada, n1 AS saida, CAST(NULL AS BIGINT) AS rotulados_erro FROM n
UNION ALL SELECT 'include_only', n1, n2, CAST(NULL AS BIGINT) FROM n
UNION ALL SELECT 'case_when', n2, n2, erro FROM n
