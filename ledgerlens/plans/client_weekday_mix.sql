-- Per client and weekday: eligible rows and their share of the client's rows.
WITH c AS (
    SELECT client_id, CAST(dayofweek(CAST(data_transacao AS TIMESTAMP)) + 1 AS INTEGER) AS dia_semana,
           count(*) AS linhas
    FROM card_txn_raw
    WHERE client_id IS NOT NULL AND status_transacao IN ('00', '10', '11', '85')
    GROUP BY 1, 2
)
SELECT client_id, dia_semana, linhas,
       CAST(linhas AS DOUBLE) / sum(linhas) OVER (PARTITION BY client_id) AS share
FROM c
