-- Cleaned card rows of the snapshot: accepted statuses, a client, the
-- segment lookup and the padded yyyy-MM-dd date key.
SELECT r.client_id,
       r.destino AS estabelecimento,
       r.data_transacao,
       r.valor,
       CAST(r.ano AS VARCHAR) || '-' || lpad(CAST(r.mes AS VARCHAR), 2, '0') || '-' || lpad(CAST(r.dia AS VARCHAR), 2, '0') AS anomesdia,
       COALESCE(s.subproduto, 'erro') AS subproduto
FROM card_txn_raw r
LEFT JOIN product_segments s ON r.produto_origem = s.produto_origem
WHERE r.client_id IS NOT NULL AND r.status_transacao IN ('00', '10', '11', '85')
