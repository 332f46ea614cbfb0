SELECT tx_id, tx_ts, tx_date, client_id, city, segment, merchant_id, category, amount, currency, amount_rub, status
FROM wide
WHERE tx_id > (SELECT coalesce(max(tx_id), 0) FROM wide WHERE in_first_load)
ORDER BY tx_id
