WITH both_states AS (
    SELECT false AS is_new, tx_month, spent FROM wide
    UNION ALL
    SELECT true, CAST(strftime(tx_ts, '%Y%m') AS INTEGER), spent
    FROM corrected JOIN dim_client USING (client_id) JOIN dim_merchant USING (merchant_id)
    WHERE least(tx_id, client_id, merchant_id) >= 0
      AND tx_ts IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND status IS NOT NULL
      AND city IS NOT NULL AND segment IS NOT NULL AND category IS NOT NULL
)
SELECT tx_month,
       count(*) FILTER (NOT is_new) AS old_rows,
       count(*) FILTER (is_new) AS new_rows,
       coalesce(sum(spent) FILTER (NOT is_new), 0) AS old_rub,
       coalesce(sum(spent) FILTER (is_new), 0) AS new_rub
FROM both_states
GROUP BY 1
