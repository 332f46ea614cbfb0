WITH records AS (
    SELECT * FROM client_exports
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, changed_at ORDER BY export_id DESC) = 1
)
SELECT tx_month,
       if(export_id IS NULL, stored.city, records.city) AS city,
       if(export_id IS NULL, stored.segment, records.segment) AS segment,
       count(*) AS tx, count(DISTINCT paid.client_id) AS clients, coalesce(sum(spent), 0) AS sum_rub
FROM (SELECT * FROM successes WHERE tx_ts IS NOT NULL) AS paid
ASOF LEFT JOIN records ON records.client_id = paid.client_id AND paid.tx_ts >= records.changed_at
LEFT JOIN dim_client AS stored ON stored.client_id = paid.client_id
WHERE export_id IS NOT NULL OR stored.client_id IS NOT NULL
GROUP BY 1, 2, 3
