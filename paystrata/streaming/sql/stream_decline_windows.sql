SELECT merchant_id, time_bucket(INTERVAL 15 MINUTE, tx_ts) - to_minutes(earlier) AS window_start,
       count(*) AS tx_total, count(*) FILTER (status = 'declined') AS tx_declined
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM transactions_raw)
WHERE merchant_id IS NOT NULL AND tx_ts IS NOT NULL
GROUP BY 1, 2
HAVING tx_declined >= 3 AND 2 * tx_declined >= tx_total
