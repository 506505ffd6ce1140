SELECT product, CAST(row_number() OVER (ORDER BY product) AS BIGINT) AS position
FROM stored_estimates WHERE reliable
