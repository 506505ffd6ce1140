WITH requests AS (SELECT DISTINCT request_id, product, price_change FROM price_requests)
SELECT product, CAST(COUNT(*) AS BIGINT) AS requests FROM requests r
WHERE product IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_estimates e WHERE e.product = r.product)
GROUP BY product
