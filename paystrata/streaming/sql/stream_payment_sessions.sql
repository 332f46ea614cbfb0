WITH marked AS (
    SELECT *, tx_ts > lag(tx_ts) OVER (PARTITION BY client_id ORDER BY tx_ts, tx_id) + INTERVAL 30 MINUTE AS opens
    FROM payments
    WHERE client_id IS NOT NULL AND tx_ts IS NOT NULL
)
SELECT client_id, min(tx_ts) AS started_at, max(tx_ts) AS ended_at,
       count(*) AS tx_count, coalesce(sum(spent), 0) AS sum_rub
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY tx_ts, tx_id) AS visit FROM marked)
GROUP BY client_id, visit
