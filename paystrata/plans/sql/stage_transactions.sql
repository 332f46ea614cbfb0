SELECT client_id, merchant_id, amount, currency, status, tx_ts FROM incoming_payments
