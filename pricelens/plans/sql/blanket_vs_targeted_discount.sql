WITH r AS (
    SELECT elastic, avg_price * avg_demand AS base,
           avg_price * avg_demand * pow(0.9, elasticity + 1.0) AS cut
    FROM stored_estimates WHERE reliable
), t AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS products,
           CAST(COUNT(*) FILTER (WHERE elastic) AS BIGINT) AS elastic_products,
           coalesce(sum(base), 0.0) AS baseline_revenue,
           coalesce(sum(cut), 0.0) AS blanket_revenue,
           coalesce(sum(CASE WHEN elastic THEN cut ELSE base END), 0.0) AS targeted_revenue
    FROM r
)
SELECT *,
       CASE WHEN baseline_revenue = 0 THEN 0.0 ELSE round_even(round(((blanket_revenue / baseline_revenue - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 END AS blanket_change_pct,
       CASE WHEN baseline_revenue = 0 THEN 0.0 ELSE round_even(round(((targeted_revenue / baseline_revenue - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 END AS targeted_change_pct
FROM t
