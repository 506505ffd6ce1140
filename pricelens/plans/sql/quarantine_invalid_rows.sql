WITH raw AS (
    SELECT record_id, product, price AS price_text, demand AS demand_text,
           CASE WHEN regexp_full_match(regexp_replace(price, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(price, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(price, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE) END AS p,
           CASE WHEN regexp_full_match(regexp_replace(demand, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(demand, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(demand, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE) END AS d
    FROM price_observations
)
SELECT * FROM (
    SELECT record_id, product, price_text AS price, demand_text AS demand,
           CASE WHEN product IS NULL THEN 'missing_product'
                WHEN p IS NULL THEN 'invalid_price'
                WHEN d IS NULL THEN 'invalid_demand'
                WHEN p <= 0 THEN 'nonpositive_price'
                WHEN d <= 0 THEN 'nonpositive_demand' END AS reason
    FROM raw
) WHERE reason IS NOT NULL
