SELECT tx_id, min(tx_id) OVER copies AS original_tx_id, row_number() OVER copies AS copy_no,
       CAST(coalesce(spent, 0) AS DECIMAL(14, 2)) AS overstated_rub
FROM payments
WINDOW copies AS (PARTITION BY client_id, merchant_id, amount, currency, status, tx_ts ORDER BY tx_id)
QUALIFY copy_no > 1
