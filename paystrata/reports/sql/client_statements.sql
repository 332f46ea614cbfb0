SELECT tx_id, client_id, tx_month, row_number() OVER lines AS line_no, merchant_name, status, amount_rub,
       coalesce(sum(spent) OVER lines, 0) AS running_rub
FROM payments JOIN dim_client USING (client_id) LEFT JOIN dim_merchant USING (merchant_id)
WHERE tx_ts IS NOT NULL
WINDOW lines AS (PARTITION BY client_id, tx_month ORDER BY tx_ts, tx_id)
