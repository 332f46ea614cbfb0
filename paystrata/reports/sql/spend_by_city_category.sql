SELECT city, category, count(*) AS tx, sum(spent) AS sum_rub
FROM wide
WHERE spent IS NOT NULL
GROUP BY ALL
ORDER BY sum_rub DESC, city, category
