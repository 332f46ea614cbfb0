WITH compared AS (
    SELECT resent.tx_id,
           staged.tx_id IS NULL AS is_missing,
           concat_ws(',',
                     if(resent.client_id IS DISTINCT FROM staged.client_id, 'client_id', NULL),
                     if(resent.merchant_id IS DISTINCT FROM staged.merchant_id, 'merchant_id', NULL),
                     if(resent.amount IS DISTINCT FROM staged.amount, 'amount', NULL),
                     if(resent.currency IS DISTINCT FROM staged.currency, 'currency', NULL),
                     if(resent.status IS DISTINCT FROM staged.status, 'status', NULL),
                     if(resent.tx_ts IS DISTINCT FROM staged.tx_ts, 'tx_ts', NULL)) AS differing
    FROM newest_resent AS resent LEFT JOIN transactions_raw AS staged ON staged.tx_id = resent.tx_id
)
SELECT tx_id,
       CASE WHEN is_missing THEN 'missing' WHEN differing = '' THEN 'same' ELSE 'changed' END AS verdict,
       if(verdict = 'changed', differing, NULL) AS changed_columns,
       versions
FROM compared
JOIN (SELECT tx_id, count(DISTINCT resend_id) AS versions FROM transactions_resent GROUP BY 1) USING (tx_id)
