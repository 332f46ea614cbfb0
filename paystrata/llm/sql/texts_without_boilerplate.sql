WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
widespread AS (SELECT content FROM trimmed WHERE content <> '' GROUP BY content HAVING count(DISTINCT [source]) >= 10),
rest AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS text
    FROM trimmed ANTI JOIN widespread USING (content)
    GROUP BY doc_id
)
SELECT doc_id, if(documents.text IS NULL, NULL, coalesce(rest.text, '')) AS text
FROM documents LEFT JOIN rest USING (doc_id)
