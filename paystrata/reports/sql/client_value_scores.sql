WITH clients AS (
    SELECT client_id, CAST(DATE '2026-10-10' - max(tx_date) AS INTEGER) AS recency_days,
           count(*) AS tx_success, coalesce(sum(spent), 0) AS total_rub
    FROM successes JOIN dim_client USING (client_id)
    WHERE tx_date <= DATE '2026-10-10'
    GROUP BY 1
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY tx_success) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_rub) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM clients
