-- Days from the first and the last transaction date to 2024-07-01 per key
-- of each view, over the last 365 days.
WITH e AS (
    SELECT client_id, destino, CAST(CAST(data_transacao AS TIMESTAMP) AS DATE) AS d
    FROM card_txn_raw
    WHERE client_id IS NOT NULL AND status_transacao IN ('00', '10', '11', '85')
),
w AS (SELECT * FROM e WHERE date_diff('day', d, DATE '2024-07-01') BETWEEN 0 AND 365),
v AS (
    SELECT 'cliente' AS visao, client_id, CAST(NULL AS VARCHAR) AS estabelecimento, min(d) AS lo, max(d) AS hi
    FROM w GROUP BY client_id
    UNION ALL
    SELECT 'estabelecimento', CAST(NULL AS VARCHAR), destino, min(d), max(d)
    FROM w WHERE destino IS NOT NULL GROUP BY destino
    UNION ALL
    SELECT 'cliente_estabelecimento', client_id, destino, min(d), max(d)
    FROM w WHERE destino IS NOT NULL GROUP BY client_id, destino
)
SELECT visao, client_id, estabelecimento, 'geral' AS subproduto, 'ultimos365Dias' AS janela, 'geral' AS periodo,
       CAST(date_diff('day', lo, DATE '2024-07-01') AS INTEGER) AS diasDesdePrimeiraTransacao,
       CAST(date_diff('day', hi, DATE '2024-07-01') AS INTEGER) AS diasDesdeUltimaTransacao
FROM v
