WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_id) AS size
    FROM (SELECT DISTINCT client_id, merchant_id FROM successes WHERE client_id IS NOT NULL)
),
pairs AS (
    SELECT a.merchant_id, b.merchant_id AS other_merchant_id, count(*) AS shared_clients,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences AS a JOIN audiences AS b ON a.client_id = b.client_id AND a.merchant_id <> b.merchant_id
    GROUP BY a.merchant_id, b.merchant_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT merchant_id, CAST(row_number() OVER closest AS INTEGER) AS place, other_merchant_id, shared_clients, similarity
FROM pairs
WINDOW closest AS (PARTITION BY merchant_id ORDER BY similarity DESC, other_merchant_id)
QUALIFY place <= 5
