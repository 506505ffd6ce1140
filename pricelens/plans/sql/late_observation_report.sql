WITH records AS (
    SELECT DISTINCT record_id, seen_at, ingested_at FROM price_observations
), d AS (
    SELECT CAST(timezone('UTC', seen_at) AS DATE) AS seen_date,
           epoch_us(ingested_at) - epoch_us(seen_at) AS delay_us
    FROM records
)
SELECT seen_date, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE delay_us > 86400000000) AS BIGINT) AS late_records,
       round_even(round((100.0 * COUNT(*) FILTER (WHERE delay_us > 86400000000) / COUNT(*)) * 10.0, 6), 0) / 10.0 + 0.0 AS pct_late,
       max(delay_us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY seen_date
