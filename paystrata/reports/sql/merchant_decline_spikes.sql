WITH daily AS (
    SELECT merchant_id, tx_date AS report_date,
           count(*) AS tx_total, count(*) FILTER (status = 'declined') AS tx_declined
    FROM payments
    GROUP BY ALL
)
SELECT this.*, CAST(sum(base.tx_total) AS BIGINT) AS base_total, CAST(sum(base.tx_declined) AS BIGINT) AS base_declined
FROM daily AS this
JOIN daily AS base ON base.merchant_id = this.merchant_id AND this.report_date - base.report_date BETWEEN 1 AND 28
WHERE this.tx_declined >= 3
GROUP BY 1, 2, 3, 4
HAVING base_total >= 20 AND this.tx_declined * base_total > 3 * base_declined * this.tx_total
