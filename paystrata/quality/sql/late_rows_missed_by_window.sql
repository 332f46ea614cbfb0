WITH lags AS (
    SELECT CAST(CAST(loaded_at AS DATE) - tx_date AS INTEGER) AS lag_days,
           count(*) AS tx, coalesce(sum(spent), 0) AS sum_rub
    FROM payments
    WHERE tx_ts IS NOT NULL AND loaded_at IS NOT NULL
    GROUP BY 1
)
SELECT *,
       CAST(sum(tx) OVER () - sum(tx) OVER by_lag AS BIGINT) AS later_tx,
       sum(sum_rub) OVER () - sum(sum_rub) OVER by_lag AS later_rub,
       sum(tx) OVER by_lag / sum(tx) OVER () AS covered_share,
       lag_days > 7 AS outside_window
FROM lags
WINDOW by_lag AS (ORDER BY lag_days)
