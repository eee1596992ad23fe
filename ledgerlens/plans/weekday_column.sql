-- Weekday number (1 = Sunday .. 7 = Saturday) of each raw card row.
SELECT id_transacao, data_transacao, CAST(dayofweek(TRY_CAST(data_transacao AS TIMESTAMP)) + 1 AS INTEGER) AS dia_semana
FROM card_txn_raw
