SELECT record_id, max(product) AS product, CAST(COUNT(*) AS BIGINT) AS copies
FROM price_observations GROUP BY record_id HAVING COUNT(*) > 1
