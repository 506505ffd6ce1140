WITH requests AS (SELECT DISTINCT request_id, product, price_change FROM price_requests)
SELECT r.request_id, r.product, e.elasticity, e.ci95_low, e.ci95_high, e.r2, e.n, e.avg_price,
       e.avg_demand, e.category, e.well_fit, e.elastic, e.reliable
FROM requests r JOIN stored_estimates e ON r.product = e.product
