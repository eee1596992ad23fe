-- Per client, half-open amount buckets over eligible transactions: each
-- non-negative amount counts in exactly one bucket.
SELECT client_id,
       CAST(count(*) FILTER (WHERE valor >= 0 AND valor < 500) AS BIGINT) AS cluster0A500Valor,
       CAST(count(*) FILTER (WHERE valor >= 500 AND valor < 1000) AS BIGINT) AS cluster500A1000Valor,
       CAST(count(*) FILTER (WHERE valor >= 1000 AND valor < 2000) AS BIGINT) AS cluster1000A2000Valor,
       CAST(count(*) FILTER (WHERE valor >= 2000 AND valor < 3000) AS BIGINT) AS cluster2000A3000Valor,
       CAST(count(*) FILTER (WHERE valor >= 3000 AND valor < 5000) AS BIGINT) AS cluster3000A5000Valor,
       CAST(count(*) FILTER (WHERE valor >= 5000 AND valor < 7000) AS BIGINT) AS cluster5000A7000Valor,
       CAST(count(*) FILTER (WHERE valor >= 7000 AND valor <= 10000) AS BIGINT) AS cluster7000A10000Valor,
       CAST(count(*) FILTER (WHERE valor > 10000) AS BIGINT) AS clusterAcima10000Valor
FROM card_txn_raw
WHERE client_id IS NOT NULL AND status_transacao IN ('00', '10', '11', '85')
GROUP BY client_id
