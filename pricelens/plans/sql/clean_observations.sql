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
)
SELECT * FROM cleaned
