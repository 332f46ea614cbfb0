SELECT client_id, full_name, city, segment, registered_at, export_id, changed_at
FROM (FROM dim_client UNION ALL BY NAME FROM client_exports)
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC NULLS LAST, export_id DESC NULLS LAST) = 1
