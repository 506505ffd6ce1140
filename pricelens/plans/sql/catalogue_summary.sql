WITH typed AS (
    SELECT record_id, product, NULLIF(category, '') AS category,
           CASE WHEN regexp_full_match(regexp_replace(price, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(price, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(price, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(regexp_replace(demand, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(demand, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(demand, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE) END AS demand,
           merchant, seen_at, ingested_at
    FROM price_observations
), cleaned AS (
    SELECT record_id, product, category, price, demand, merchant, seen_at, ingested_at
    FROM typed
    WHERE product IS NOT NULL AND price > 0 AND demand > 0
), stats AS (
    SELECT product, COUNT(*) AS n, COUNT(DISTINCT price) AS distinct_prices,
           regr_sxx(ln(demand), ln(price)) AS sxx,
           regr_syy(ln(demand), ln(price)) AS syy,
           regr_sxy(ln(demand), ln(price)) AS sxy,
           avg(price) AS mean_price, avg(demand) AS mean_demand,
           min(demand) = max(demand) AS flat
    FROM cleaned
    GROUP BY product
), modal AS (
    SELECT product, category FROM (
        SELECT product, category,
               row_number() OVER (PARTITION BY product ORDER BY cnt DESC, category ASC) AS rk
        FROM (SELECT product, category, COUNT(*) AS cnt
              FROM cleaned WHERE category IS NOT NULL GROUP BY product, category)
    ) WHERE rk = 1
), slopes AS (
    SELECT *,
           CASE WHEN flat THEN 0.0 ELSE sxy / sxx END AS beta,
           CASE WHEN flat THEN 0.0 WHEN sxx * syy = 0 THEN 0.0 ELSE least(1.0, sxy * sxy / (sxx * syy)) END AS r2_raw
    FROM stats
    WHERE n >= 12 AND distinct_prices >= 3 AND sxx > 0
), errs AS (
    SELECT *,
           CASE WHEN flat OR n = 2 THEN 0.0
                ELSE sqrt((1.0 - r2_raw) * syy / (sxx * (n - 2))) END AS se
    FROM slopes
), estimates AS (
    SELECT s.product,
           round_even(round((beta) * 10000.0, 6), 0) / 10000.0 + 0.0 AS elasticity,
           round_even(round((beta - 1.960201239890626 * se) * 10000.0, 6), 0) / 10000.0 + 0.0 AS ci95_low,
           round_even(round((beta + 1.960201239890626 * se) * 10000.0, 6), 0) / 10000.0 + 0.0 AS ci95_high,
           round_even(round((r2_raw) * 10000.0, 6), 0) / 10000.0 + 0.0 AS r2,
           CAST(n AS BIGINT) AS n,
           round_even(round((mean_price) * 100.0, 6), 0) / 100.0 + 0.0 AS avg_price,
           round_even(round((mean_demand) * 100.0, 6), 0) / 100.0 + 0.0 AS avg_demand,
           coalesce(m.category, '') AS category,
           r2_raw >= 0.05 AS well_fit,
           abs(beta) > 1.0 AS elastic,
           r2_raw >= 0.05 AND beta BETWEEN -10.0 AND -0.05 AS reliable
    FROM errs s LEFT JOIN modal m ON s.product = m.product
)
SELECT CAST(COUNT(*) AS BIGINT) AS total_products,
       CAST(COUNT(*) FILTER (WHERE well_fit) AS BIGINT) AS well_fit_products,
       CAST(COUNT(*) FILTER (WHERE reliable) AS BIGINT) AS reliable_products,
       coalesce(round_even(round((100.0 * avg(CASE WHEN elasticity < 0 THEN 1.0 ELSE 0.0 END)) * 10.0, 6), 0) / 10.0 + 0.0, 0.0) AS pct_negative_sign,
       round_even(round((median(elasticity) FILTER (WHERE reliable)) * 10000.0, 6), 0) / 10000.0 + 0.0 AS median_reliable_elasticity,
       coalesce(round_even(round((100.0 * avg(CASE WHEN elastic THEN 1.0 ELSE 0.0 END) FILTER (WHERE reliable)) * 10.0, 6), 0) / 10.0 + 0.0, 0.0) AS pct_elastic_among_reliable
FROM estimates
