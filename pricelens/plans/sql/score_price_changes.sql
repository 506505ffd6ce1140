WITH requests AS (SELECT DISTINCT request_id, product, price_change FROM price_requests)
SELECT r.request_id, r.product, r.price_change, e.elasticity,
       CASE WHEN e.elastic THEN 'elastic' ELSE 'inelastic' END AS classification,
       round_even(round((e.avg_price * (CASE WHEN 1.0 + r.price_change <= 0 THEN 0.000001 ELSE 1.0 + r.price_change END)) * 100.0, 6), 0) / 100.0 + 0.0 AS new_price,
       round_even(round(((pow((CASE WHEN 1.0 + r.price_change <= 0 THEN 0.000001 ELSE 1.0 + r.price_change END), e.elasticity) - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 AS demand_change_pct,
       round_even(round(((pow((CASE WHEN 1.0 + r.price_change <= 0 THEN 0.000001 ELSE 1.0 + r.price_change END), e.elasticity + 1.0) - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 AS revenue_change_pct
FROM requests r JOIN stored_estimates e ON r.product = e.product
WHERE r.price_change IS NOT NULL
