WITH RECURSIVE items AS (
    SELECT DISTINCT client_id, tx_month, category
    FROM successes JOIN dim_merchant USING (merchant_id)
    WHERE client_id IS NOT NULL AND tx_ts IS NOT NULL AND category IS NOT NULL
),
subsets AS (
    SELECT client_id, tx_month, category AS last_member, category AS category_set, 1 AS set_size FROM items
    UNION ALL
    SELECT client_id, tx_month, category, category_set || '|' || category, set_size + 1
    FROM subsets JOIN items USING (client_id, tx_month)
    WHERE category > last_member
),
all_baskets AS (
    SELECT count(DISTINCT (client_id, tx_month)) FROM items
)
SELECT category_set, set_size, count(*) AS baskets, count(*) / (FROM all_baskets) AS support
FROM subsets
WHERE set_size > 1
GROUP BY 1, 2
HAVING 20 * count(*) >= (FROM all_baskets)
