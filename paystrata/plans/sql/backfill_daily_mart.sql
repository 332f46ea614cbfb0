SELECT tx_date AS report_date, city, category,
       count(*) AS tx_total,
       count(*) FILTER (status = 'success') AS tx_success,
       count(*) FILTER (status = 'declined') AS tx_declined,
       CAST(coalesce(sum(spent), 0) AS DECIMAL(16, 2)) AS sum_rub,
       CAST(sign(sum(spent)) * ((CAST(abs(sum(spent)) * 200 AS HUGEINT) + count(spent))
            // nullif(2 * count(spent), 0)) * 0.01 AS DECIMAL(14, 2)) AS avg_check_rub,
       CAST((20000 * count(*) FILTER (status = 'declined') + count(tx_id))
            // nullif(2 * count(tx_id), 0) * 0.01 AS DECIMAL(5, 2)) AS declined_share
FROM reportable
GROUP BY ALL
