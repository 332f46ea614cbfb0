SELECT tx_id, client_id, merchant_id, tx_ts, tx_date, amount, currency, amount_rub, status
FROM facts
WHERE tx_id > 0 AND (in_first_load OR tx_id > (SELECT coalesce(max(tx_id), 0) FROM facts WHERE in_first_load))
