WITH visits AS (
    SELECT client_id, tx_date, tx_date - lag(tx_date) OVER (PARTITION BY client_id ORDER BY tx_date) AS gap
    FROM (SELECT DISTINCT client_id, tx_date FROM successes WHERE client_id IS NOT NULL AND tx_date IS NOT NULL)
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(tx_date), max(tx_date), INTERVAL 1 DAY)) AS DATE) AS report_date FROM visits
)
SELECT report_date,
       count(DISTINCT client_id) FILTER (tx_date = report_date) AS active_1d,
       count(DISTINCT client_id) FILTER (tx_date > report_date - 7) AS active_7d,
       count(DISTINCT client_id) AS active_30d,
       count(*) FILTER (tx_date = report_date AND gap IS NULL) AS first_time,
       count(*) FILTER (tx_date = report_date AND gap > 30) AS returned
FROM calendar LEFT JOIN visits ON tx_date BETWEEN report_date - 29 AND report_date
GROUP BY 1
