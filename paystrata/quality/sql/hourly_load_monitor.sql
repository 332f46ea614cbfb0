WITH loads AS (
    SELECT date_trunc('hour', loaded_at) AS load_hour, count(*) AS loaded, max(tx_id) AS top_id
    FROM transactions_raw
    GROUP BY 1
),
hours AS (
    SELECT unnest(generate_series(min(load_hour), max(load_hour), INTERVAL 1 HOUR)) AS load_hour FROM loads
)
SELECT load_hour,
       coalesce(loaded, 0) AS row_count,
       lag(coalesce(loaded, 0), 168) OVER by_hour AS week_ago_rows,
       date_diff('hour', max(load_hour) FILTER (loaded > 0) OVER by_hour, load_hour) AS hours_without_load,
       max(top_id) OVER by_hour AS max_tx_id
FROM hours LEFT JOIN loads USING (load_hour)
WINDOW by_hour AS (ORDER BY load_hour)
