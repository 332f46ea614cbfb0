SELECT tx_id, tx_month, currency, amount,
       count(*) OVER (PARTITION BY tx_month, currency) AS stratum_rows,
       if(3 * CAST('0x' || md5('42:queue:' || tx_id)[:8] AS BIGINT) // 4294967296 = 2, 'deep', 'routine') AS queue
FROM payments
QUALIFY row_number() OVER (PARTITION BY tx_month, currency ORDER BY md5('42:audit:' || tx_id)[:8], tx_id) <= 25
