-- The layers of the warehouse as plain SQL over the input tables.
WITH payments AS (
    SELECT *,
           CAST(tx_ts AS DATE) AS tx_date,
           CAST(coalesce(strftime(tx_ts, '%Y%m'), '0') AS INTEGER) AS tx_month,
           CAST(amount * if(currency = 'USD', 90, if(currency = 'EUR', 100, 1)) AS DECIMAL(14, 2)) AS amount_rub,
           if(status = 'success', amount_rub, NULL) AS spent,
           coalesce(loaded_at < TIMESTAMP '2026-10-06', false) AS in_first_load
    FROM transactions_raw
),
successes AS (
    SELECT * FROM payments WHERE status = 'success'
),
facts AS (
    SELECT *
    FROM payments
    WHERE (client_id IS NULL OR client_id IN (SELECT client_id FROM dim_client))
      AND (merchant_id IS NULL OR merchant_id IN (SELECT merchant_id FROM dim_merchant))
),
joined AS (
    SELECT payments.*, city, segment, category
    FROM payments JOIN dim_client USING (client_id) JOIN dim_merchant USING (merchant_id)
),
reportable AS (
    SELECT * FROM joined WHERE tx_date IS NOT NULL AND city IS NOT NULL AND category IS NOT NULL
),
wide AS (
    SELECT * REPLACE (date_trunc('second', tx_ts) AS tx_ts)
    FROM reportable
    WHERE least(tx_id, client_id, merchant_id) >= 0
      AND amount IS NOT NULL AND currency IS NOT NULL AND status IS NOT NULL AND segment IS NOT NULL
),
newest_resent AS (
    SELECT * FROM transactions_resent QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY resend_id DESC) = 1
),
corrected AS (
    SELECT *,
           CAST(tx_ts AS DATE) AS tx_date,
           CAST(amount * if(currency = 'USD', 90, if(currency = 'EUR', 100, 1)) AS DECIMAL(14, 2)) AS amount_rub,
           if(status = 'success', amount_rub, NULL) AS spent
    FROM (
        SELECT * FROM transactions_raw ANTI JOIN newest_resent USING (tx_id)
        UNION ALL BY NAME
        SELECT * FROM newest_resent
    )
),
-- DuckDB divides decimals as doubles, so ratios are rounded in integer arithmetic, here and in the daily mart.
client_figures AS (
    SELECT client_id, full_name, city, segment,
           count(tx_id) AS tx_count,
           CAST(coalesce(sum(spent), 0) AS DECIMAL(16, 2)) AS total_rub,
           CAST(sign(sum(spent)) * ((CAST(abs(sum(spent)) * 200 AS HUGEINT) + count(spent))
                // nullif(2 * count(spent), 0)) * 0.01 AS DECIMAL(14, 2)) AS avg_check_rub,
           CAST((20000 * count(*) FILTER (status = 'declined') + count(tx_id))
                // nullif(2 * count(tx_id), 0) * 0.01 AS DECIMAL(5, 2)) AS declined_share,
           max(tx_ts) AS last_tx_ts
    FROM dim_client LEFT JOIN facts USING (client_id)
    GROUP BY ALL
)
