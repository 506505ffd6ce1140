WITH steps AS (
    SELECT product, category, elasticity, avg_price * avg_demand AS baseline, CAST(s AS INTEGER) AS step,
           round_even(round(((pow(CASE WHEN 1.0 + s / 100.0 <= 0 THEN 0.000001 ELSE 1.0 + s / 100.0 END, elasticity + 1.0) - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 AS rev
    FROM stored_estimates, range(-50, 21, 5) t(s) WHERE reliable
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY rev DESC, abs(step) ASC, step ASC) AS rk FROM steps
), best AS (
    SELECT category, step, baseline,
           baseline * pow(CASE WHEN 1.0 + step / 100.0 <= 0 THEN 0.000001 ELSE 1.0 + step / 100.0 END, elasticity + 1.0) AS at_best
    FROM ranked WHERE rk = 1
), totals AS (
    SELECT category, CAST(COUNT(*) AS BIGINT) AS products,
           CAST(COUNT(*) FILTER (WHERE step < 0) AS BIGINT) AS discounted,
           CAST(COUNT(*) FILTER (WHERE step > 0) AS BIGINT) AS raised,
           CAST(COUNT(*) FILTER (WHERE step = 0) AS BIGINT) AS held,
           sum(baseline) AS baseline_revenue, sum(at_best) AS best_step_revenue
    FROM best GROUP BY category
)
SELECT *, CASE WHEN baseline_revenue = 0 THEN 0.0 ELSE round_even(round(((best_step_revenue / baseline_revenue - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 END AS gain_pct
FROM totals
