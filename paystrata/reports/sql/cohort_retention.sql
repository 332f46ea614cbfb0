WITH members AS (
    SELECT client_id, registered_at, CAST(strftime(registered_at, '%Y%m') AS INTEGER) AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', registered_at)) AS cohort_size
    FROM dim_client
)
SELECT cohort_month, CAST(date_diff('month', registered_at, tx_date) AS INTEGER) AS age_months, cohort_size,
       count(DISTINCT client_id) AS active_clients, count(DISTINCT client_id) / cohort_size AS retention,
       coalesce(sum(spent), 0) AS sum_rub
FROM successes JOIN members USING (client_id)
WHERE age_months >= 0
GROUP BY 1, 2, 3
