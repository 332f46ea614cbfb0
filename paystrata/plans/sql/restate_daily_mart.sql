WITH old_mart AS (
    SELECT tx_date, city, category, count(*) AS old_tx, CAST(coalesce(sum(spent), 0) AS DECIMAL(16, 2)) AS old_rub
    FROM reportable
    GROUP BY ALL
),
new_mart AS (
    SELECT tx_date, city, category, count(*) AS new_tx, CAST(coalesce(sum(spent), 0) AS DECIMAL(16, 2)) AS new_rub
    FROM corrected JOIN dim_client USING (client_id) JOIN dim_merchant USING (merchant_id)
    WHERE tx_date IS NOT NULL AND city IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT tx_date AS report_date, city, category,
       CASE WHEN old_tx IS NULL THEN 'insert' WHEN new_tx IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       old_tx, new_tx, old_rub, new_rub
FROM old_mart FULL JOIN new_mart USING (tx_date, city, category)
WHERE old_tx IS DISTINCT FROM new_tx OR old_rub IS DISTINCT FROM new_rub
