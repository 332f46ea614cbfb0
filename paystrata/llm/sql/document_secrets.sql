WITH matches AS (
    SELECT doc_id,
           regexp_extract_all(
               body, '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2
           ) AS assigned,
           regexp_extract_all(body, 'AKIA[A-Z0-9]+') AS access_keys,
           regexp_extract_all(body, '[0-9a-f]+') AS hex_runs
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
)
SELECT doc_id,
       len(list_filter(assigned, lambda found: length(found) >= 6)) AS n_assign,
       len(list_filter(access_keys, lambda found: length(found) >= 20)) AS n_access,
       len(list_filter(hex_runs, lambda found: length(found) >= 24)) AS n_hex
FROM matches
