WITH steps AS (
    SELECT e.*, CAST(s AS INTEGER) AS step_pct, s / 100.0 AS price_change
    FROM stored_estimates e, range(-50, 21, 5) t(s) WHERE reliable
)
SELECT product, step_pct, price_change,
       CASE WHEN step_pct < 0 THEN 'discount' ELSE 'increase' END AS direction,
       elasticity, CASE WHEN elastic THEN 'elastic' ELSE 'inelastic' END AS classification,
       r2, avg_price, ci95_low, ci95_high,
       round_even(round((avg_price * (CASE WHEN 1.0 + price_change <= 0 THEN 0.000001 ELSE 1.0 + price_change END)) * 100.0, 6), 0) / 100.0 + 0.0 AS new_price,
       round_even(round(((pow((CASE WHEN 1.0 + price_change <= 0 THEN 0.000001 ELSE 1.0 + price_change END), elasticity) - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 AS demand_change_pct,
       round_even(round(((pow((CASE WHEN 1.0 + price_change <= 0 THEN 0.000001 ELSE 1.0 + price_change END), elasticity + 1.0) - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 AS revenue_change_pct
FROM steps
