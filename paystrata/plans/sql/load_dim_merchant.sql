SELECT *, false AS is_new FROM dim_merchant
UNION ALL
SELECT merchant_id, merchant_name, category, true
FROM merchant_exports ANTI JOIN dim_merchant USING (merchant_id)
WHERE merchant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY export_id) = 1
