WITH paid AS (
    SELECT * FROM successes JOIN dim_client USING (client_id) LEFT JOIN dim_merchant USING (merchant_id)
),
favourites AS (
    SELECT client_id, category AS top_category, coalesce(sum(spent), 0) AS top_category_rub
    FROM paid
    WHERE category IS NOT NULL
    GROUP BY client_id, category
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY top_category_rub DESC, category) = 1
)
SELECT client_id,
       coalesce(sum(spent) FILTER (currency = 'USD'), 0) AS usd_rub,
       coalesce(sum(spent) FILTER (currency = 'EUR'), 0) AS eur_rub,
       coalesce(sum(spent), 0) - usd_rub - eur_rub AS other_rub,
       count(DISTINCT category) AS categories, top_category, top_category_rub
FROM paid LEFT JOIN favourites USING (client_id)
GROUP BY client_id, top_category, top_category_rub
