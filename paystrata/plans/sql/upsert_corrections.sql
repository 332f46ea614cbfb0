SELECT tx_id, client_id, merchant_id, amount, currency, status, tx_ts, tx_date, amount_rub, resend_id FROM corrected
