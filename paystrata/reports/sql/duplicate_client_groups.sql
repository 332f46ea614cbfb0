WITH RECURSIVE records AS (
    SELECT DISTINCT client_id,
           nullif(trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' '), '') AS person,
           nullif(trim(regexp_replace(lower(city), ' +', ' ', 'g'), ' '), '') AS place
    FROM (FROM dim_client UNION ALL BY NAME FROM client_exports)
    WHERE client_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.client_id AS from_id, b.client_id AS to_id
    FROM records AS a JOIN records AS b USING (person, place)
),
reached AS (
    SELECT client_id, client_id AS other_id FROM records
    UNION
    SELECT client_id, to_id FROM reached JOIN links ON from_id = other_id
)
SELECT client_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size FROM reached GROUP BY 1
