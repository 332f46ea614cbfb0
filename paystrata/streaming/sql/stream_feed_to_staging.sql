WITH messages AS (
    SELECT DISTINCT message_id, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS body FROM payment_messages
),
fields AS (
    SELECT *, body ->> 'client_id' AS client_text, body ->> 'merchant_id' AS merchant_text,
           body ->> 'amount' AS amount_text, body ->> 'tx_ts' AS time_text
    FROM messages
),
parsed AS (
    SELECT *,
           TRY_CAST(regexp_extract(client_text, '^[+-]?\d+$') AS BIGINT) AS client_id,
           TRY_CAST(regexp_extract(merchant_text, '^[+-]?\d+$') AS BIGINT) AS merchant_id,
           TRY_CAST(regexp_extract(amount_text, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(12, 2)) AS amount,
           TRY_CAST(regexp_extract(time_text, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
                    AS TIMESTAMP) AS tx_ts
    FROM fields
),
staged AS (
    SELECT message_id, 'staged' AS outcome, client_id, merchant_id, amount,
           body ->> 'currency' AS currency, body ->> 'status' AS status, tx_ts
    FROM parsed
    WHERE body IS NOT NULL
      AND (client_text IS NULL) = (client_id IS NULL) AND (merchant_text IS NULL) = (merchant_id IS NULL)
      AND (amount_text IS NULL) = (amount IS NULL) AND (time_text IS NULL) = (tx_ts IS NULL)
)
SELECT * FROM staged
UNION ALL BY NAME
SELECT message_id, if(body IS NULL, 'bad_json', 'bad_value') AS outcome
FROM messages ANTI JOIN staged USING (message_id)
