SELECT *, false AS is_new FROM dim_client
UNION ALL
SELECT client_id, full_name, city, segment, registered_at, true
FROM client_exports ANTI JOIN dim_client USING (client_id)
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY export_id) = 1
