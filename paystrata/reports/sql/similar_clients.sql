WITH paid AS (
    SELECT *, count(*) OVER (PARTITION BY client_id) AS size
    FROM (SELECT DISTINCT client_id, merchant_id FROM successes WHERE merchant_id IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.client_id AS client_a, b.client_id AS client_b, count(*) AS shared_merchants,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM paid AS a JOIN paid AS b ON a.merchant_id = b.merchant_id AND a.client_id < b.client_id
GROUP BY a.client_id, b.client_id, a.size, b.size
HAVING similarity >= 0.5
