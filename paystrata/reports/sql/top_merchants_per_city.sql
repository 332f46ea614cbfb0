WITH sales AS (
    SELECT city, category, merchant_id, count(*) AS tx, coalesce(sum(spent), 0) AS sum_rub
    FROM joined
    WHERE status = 'success' AND city IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT city, category, CAST(row_number() OVER (market ORDER BY sum_rub DESC, merchant_id) AS INTEGER) AS place,
       merchant_id, merchant_name, tx, sum_rub,
       CAST(sum_rub AS DOUBLE) / nullif(sum(sum_rub) OVER market, 0) AS market_share
FROM sales JOIN dim_merchant USING (merchant_id, category)
WINDOW market AS (PARTITION BY city, category)
QUALIFY place <= 3
