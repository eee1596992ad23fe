-- Raw card rows whose status is known and not on the deny-list.
SELECT * FROM card_txn_raw WHERE status_transacao NOT IN ('05', '51', '91')
