-- Card transaction ids delivered more than once: rows, distinct versions
-- (null equals null) and the sorted distinct statuses.
WITH versions AS (
    SELECT id_transacao, status_transacao, count(*) AS n
    FROM card_txn_raw
    GROUP BY id_transacao, client_id, destino, produto_origem, data_transacao, valor,
             status_transacao, ano, mes, dia, data_carga
)
SELECT id_transacao,
       CAST(sum(n) AS BIGINT) AS linhas,
       count(*) AS versoes,
       list_sort(list_distinct(list(status_transacao))) AS status_set
FROM versions
GROUP BY id_transacao
HAVING sum(n) > 1
