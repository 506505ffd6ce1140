WITH points AS (
    SELECT product, elasticity, CAST(i AS INTEGER) AS i, CASE WHEN i = 59 THEN 0.2 ELSE -0.5 + i * (0.7 / 59) END AS price_change
    FROM stored_estimates, range(60) t(i) WHERE reliable
)
SELECT product, i, price_change,
       round_even(round(((pow(CASE WHEN 1.0 + price_change <= 0 THEN 0.000001 ELSE 1.0 + price_change END, elasticity + 1.0) - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 AS revenue_change_pct
FROM points
