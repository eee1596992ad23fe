-- Per client: amount count and sum over trailing 1, 3, 6 and 12 calendar
-- months ending 2024-07-01.
WITH e AS (
    SELECT client_id, valor, CAST(CAST(data_transacao AS TIMESTAMP) AS DATE) AS d
    FROM card_txn_raw
    WHERE client_id IS NOT NULL AND status_transacao IN ('00', '10', '11', '85')
),
wins(janela, m) AS (VALUES ('ultimo1mes', 1), ('ultimos3meses', 3), ('ultimos6meses', 6), ('ultimos12meses', 12))
SELECT e.client_id, w.janela, count(e.valor) AS countValor, CAST(sum(e.valor) AS BIGINT) AS somaValor
FROM e JOIN wins w
  ON e.d BETWEEN CAST(DATE '2024-07-01' - to_months(w.m) AS DATE) AND DATE '2024-07-01'
GROUP BY 1, 2
