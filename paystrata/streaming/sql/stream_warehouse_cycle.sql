SELECT tx_id, tx_ts, tx_date, client_id, city, segment, merchant_id, category, amount, currency, amount_rub, status
FROM wide
