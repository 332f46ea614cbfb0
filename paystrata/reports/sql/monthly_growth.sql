WITH monthly AS (
    SELECT merchant_id, tx_month, date_trunc('month', tx_date) AS first_day, category,
           coalesce(sum(spent), 0) AS sum_rub
    FROM successes JOIN dim_merchant USING (merchant_id)
    WHERE tx_ts IS NOT NULL
    GROUP BY ALL
)
SELECT this.merchant_id, this.tx_month, this.category, this.sum_rub, coalesce(earlier.sum_rub, 0) AS prior_rub,
       if(prior_rub > 0, CAST(this.sum_rub - prior_rub AS DOUBLE) / prior_rub, NULL) AS growth,
       rank() OVER (PARTITION BY this.tx_month, this.category ORDER BY this.sum_rub DESC) AS category_rank
FROM monthly AS this
LEFT JOIN monthly AS earlier
  ON earlier.merchant_id = this.merchant_id AND earlier.first_day = this.first_day - INTERVAL 1 MONTH
