SELECT product, elasticity, CASE WHEN elastic THEN 'elastic' ELSE 'inelastic' END AS classification,
       round_even(round((avg_price * (CASE WHEN 1.0 + -0.1 <= 0 THEN 0.000001 ELSE 1.0 + -0.1 END)) * 100.0, 6), 0) / 100.0 + 0.0 AS new_price,
       round_even(round(((pow((CASE WHEN 1.0 + -0.1 <= 0 THEN 0.000001 ELSE 1.0 + -0.1 END), elasticity) - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 AS demand_change_pct,
       round_even(round(((pow((CASE WHEN 1.0 + -0.1 <= 0 THEN 0.000001 ELSE 1.0 + -0.1 END), elasticity + 1.0) - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 AS revenue_change_pct
FROM (SELECT * FROM stored_estimates WHERE reliable ORDER BY product LIMIT 1)
