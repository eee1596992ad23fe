-- Per merchant and transaction day: amount count and sum, distinct clients.
SELECT destino AS estabelecimento,
       CAST(CAST(data_transacao AS TIMESTAMP) AS DATE) AS dia,
       count(valor) AS countValor,
       CAST(sum(valor) AS BIGINT) AS somaValor,
       count(DISTINCT client_id) AS clientes
FROM card_txn_raw
WHERE client_id IS NOT NULL AND status_transacao IN ('00', '10', '11', '85') AND destino IS NOT NULL
GROUP BY 1, 2
