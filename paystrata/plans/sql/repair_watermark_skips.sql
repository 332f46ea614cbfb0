WITH hours AS (
    SELECT date_trunc('hour', loaded_at) AS load_hour, max(tx_id) AS top_id FROM transactions_raw GROUP BY 1
),
watermarks AS (
    SELECT this.load_hour, greatest(max(earlier.top_id), 0) AS watermark
    FROM hours AS this LEFT JOIN hours AS earlier ON earlier.load_hour < this.load_hour
    GROUP BY 1
)
SELECT tx_id, loaded_at, watermark
FROM transactions_raw JOIN watermarks ON load_hour = date_trunc('hour', loaded_at)
WHERE tx_id <= watermark
