-- Per load day: all rows, rows loaded more than one day after their
-- transaction date, and the largest lag in days.
WITH r AS (
    SELECT data_carga,
           date_diff('day', CAST(TRY_CAST(data_transacao AS TIMESTAMP) AS DATE), data_carga) AS lag
    FROM card_txn_raw
)
SELECT data_carga, count(*) AS linhas, count(*) FILTER (WHERE lag > 1) AS atrasadas,
       CAST(max(lag) AS INTEGER) AS max_atraso
FROM r
GROUP BY data_carga
