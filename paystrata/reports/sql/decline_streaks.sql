WITH numbered AS (
    SELECT *, row_number() OVER by_time AS place, lead(tx_id) OVER by_time AS following_id
    FROM payments
    WHERE client_id IS NOT NULL AND tx_ts IS NOT NULL
    WINDOW by_time AS (PARTITION BY client_id ORDER BY tx_ts, tx_id)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY client_id ORDER BY place) AS run
    FROM numbered
    WHERE status = 'declined'
)
SELECT arg_min(tx_id, place) AS first_tx_id, client_id, min(tx_ts) AS started_at, max(tx_ts) AS ended_at,
       count(*) AS declines, count(DISTINCT merchant_id) AS merchants, arg_max_null(following_id, place) AS next_tx_id
FROM runs
GROUP BY client_id, run
HAVING count(*) >= 3
