SELECT tx_id, client_id, merchant_id, amount, currency, status, tx_ts, false AS inserted
FROM transactions_raw SEMI JOIN transactions_resent USING (tx_id)
UNION ALL
SELECT tx_id, client_id, merchant_id, amount, currency, status, tx_ts, true
FROM transactions_resent ANTI JOIN transactions_raw USING (tx_id)
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY resend_id) = 1
