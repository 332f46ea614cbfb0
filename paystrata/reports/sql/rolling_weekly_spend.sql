WITH daily AS (
    SELECT city, category, tx_date, sum(spent) AS rub FROM reportable WHERE status = 'success' GROUP BY ALL
),
calendar AS (
    SELECT city, category,
           CAST(unnest(generate_series(min(tx_date), max(tx_date), INTERVAL 1 DAY)) AS DATE) AS report_date
    FROM daily
    GROUP BY city, category
)
SELECT city, category, report_date,
       coalesce(sum(rub) FILTER (tx_date = report_date), 0) AS day_rub,
       coalesce(sum(rub) FILTER (report_date - tx_date BETWEEN 0 AND 6), 0) AS week_rub,
       coalesce(sum(rub) FILTER (report_date - tx_date BETWEEN 7 AND 13), 0) AS prior_week_rub
FROM calendar JOIN daily USING (city, category)
GROUP BY city, category, report_date
