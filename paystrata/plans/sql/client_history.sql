WITH records AS (
    SELECT client_id, full_name, city, segment, NULL AS changed_at FROM dim_client
    UNION ALL
    SELECT client_id, full_name, city, segment, changed_at
    FROM client_exports
    WHERE client_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, changed_at ORDER BY export_id DESC) = 1
),
changes AS (
    SELECT *
    FROM records
    WINDOW by_time AS (PARTITION BY client_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER by_time = 1
         OR full_name IS DISTINCT FROM lag(full_name) OVER by_time
         OR city IS DISTINCT FROM lag(city) OVER by_time
         OR segment IS DISTINCT FROM lag(segment) OVER by_time
)
SELECT client_id, CAST(row_number() OVER by_time AS INTEGER) AS version_no, full_name, city, segment,
       changed_at AS valid_from, lead(changed_at) OVER by_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW by_time AS (PARTITION BY client_id ORDER BY changed_at NULLS FIRST)
