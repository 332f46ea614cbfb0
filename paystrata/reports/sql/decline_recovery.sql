SELECT failed.tx_id, failed.client_id, failed.merchant_id, retry.tx_id AS retry_tx_id,
       (epoch_us(retry.tx_ts) - epoch_us(failed.tx_ts)) // 1000000 AS wait_seconds
FROM payments AS failed
LEFT JOIN successes AS retry
  ON retry.client_id = failed.client_id AND retry.merchant_id = failed.merchant_id AND retry.amount = failed.amount
 AND retry.currency IS NOT DISTINCT FROM failed.currency
 AND retry.tx_ts BETWEEN failed.tx_ts AND failed.tx_ts + INTERVAL 30 MINUTE
WHERE failed.status = 'declined' AND failed.client_id IS NOT NULL AND failed.merchant_id IS NOT NULL
  AND failed.amount IS NOT NULL AND failed.tx_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY failed.tx_id ORDER BY retry.tx_ts, retry.tx_id) = 1
