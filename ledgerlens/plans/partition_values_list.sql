-- Distinct date partitions of the snapshot with their row counts.
SELECT CAST(ano AS VARCHAR) || '-' || lpad(CAST(mes AS VARCHAR), 2, '0') || '-' || lpad(CAST(dia AS VARCHAR), 2, '0') AS anomesdia,
       count(*) AS rows_in_partition
FROM card_txn_raw
WHERE client_id IS NOT NULL AND status_transacao IN ('00', '10', '11', '85')
GROUP BY 1
