WITH medians AS (
    SELECT merchant_id, list(spent ORDER BY spent)[(count(*) + 1) // 2] AS median_rub
    FROM successes
    WHERE spent IS NOT NULL
    GROUP BY 1
    HAVING count(*) >= 20
),
spreads AS (
    SELECT merchant_id, median_rub,
           CAST(list_sort(list(abs(spent - median_rub)))[(count(*) + 1) // 2] AS DECIMAL(16, 2)) AS spread_rub
    FROM successes JOIN medians USING (merchant_id)
    WHERE spent IS NOT NULL
    GROUP BY ALL
)
SELECT tx_id, merchant_id, amount_rub, median_rub, spread_rub
FROM successes JOIN spreads USING (merchant_id)
WHERE spread_rub > 0 AND amount_rub > median_rub + 10 * spread_rub
