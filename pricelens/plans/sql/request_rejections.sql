WITH requests AS (SELECT DISTINCT request_id, product, price_change FROM price_requests)
SELECT * FROM (
    SELECT r.request_id, r.product, r.price_change,
           CASE WHEN r.product IS NULL THEN 'null_product'
                WHEN e.product IS NULL THEN 'unknown_product'
                WHEN r.price_change IS NULL THEN 'null_price_change' END AS reason
    FROM requests r LEFT JOIN stored_estimates e ON r.product = e.product
) WHERE reason IS NOT NULL
