WITH ranked AS (
    SELECT *, row_number() OVER by_spend AS spend_rank, sum(total_rub) OVER by_spend AS cumulative_rub,
           sum(total_rub) OVER () AS grand_total
    FROM (SELECT client_id, sum(spent) AS total_rub FROM successes JOIN dim_client USING (client_id) GROUP BY 1)
    WHERE total_rub > 0
    WINDOW by_spend AS (ORDER BY total_rub DESC, client_id)
)
SELECT client_id, total_rub, spend_rank, cumulative_rub,
       CAST(cumulative_rub AS DOUBLE) / grand_total AS cumulative_share,
       CASE WHEN cumulative_rub - total_rub < 0.80 * grand_total THEN 'A'
            WHEN cumulative_rub - total_rub < 0.95 * grand_total THEN 'B'
            ELSE 'C' END AS tier
FROM ranked
