SELECT CAST(COUNT(*) AS BIGINT) AS total_products,
       CAST(COUNT(*) FILTER (WHERE well_fit) AS BIGINT) AS well_fit_products,
       CAST(COUNT(*) FILTER (WHERE reliable) AS BIGINT) AS reliable_products,
       coalesce(round_even(round((100.0 * avg(CASE WHEN elasticity < 0 THEN 1.0 ELSE 0.0 END)) * 10.0, 6), 0) / 10.0 + 0.0, 0.0) AS pct_negative_sign,
       round_even(round((median(elasticity) FILTER (WHERE reliable)) * 10000.0, 6), 0) / 10000.0 + 0.0 AS median_reliable_elasticity,
       coalesce(round_even(round((100.0 * avg(CASE WHEN elastic THEN 1.0 ELSE 0.0 END) FILTER (WHERE reliable)) * 10.0, 6), 0) / 10.0 + 0.0, 0.0) AS pct_elastic_among_reliable
FROM stored_estimates
