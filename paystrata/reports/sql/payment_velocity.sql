SELECT tx_id, client_id, count(*) OVER last_minutes AS tx_10m, count(*) OVER last_day AS tx_24h,
       coalesce(sum(spent) OVER last_day, 0) AS rub_24h, tx_10m >= 5 AS is_burst
FROM payments
WHERE client_id IS NOT NULL AND tx_ts IS NOT NULL
WINDOW last_minutes AS (PARTITION BY client_id ORDER BY tx_ts RANGE INTERVAL 10 MINUTE PRECEDING),
       last_day AS (PARTITION BY client_id ORDER BY tx_ts RANGE INTERVAL 24 HOUR PRECEDING)
