WITH steps AS (
    SELECT product, elasticity, CAST(s AS INTEGER) AS step,
           round_even(round(((pow(CASE WHEN 1.0 + s / 100.0 <= 0 THEN 0.000001 ELSE 1.0 + s / 100.0 END, elasticity + 1.0) - 1.0) * 100.0) * 10.0, 6), 0) / 10.0 + 0.0 AS rev
    FROM stored_estimates, range(-50, 21, 5) t(s) WHERE reliable
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY rev DESC, abs(step) ASC, step ASC) AS rk FROM steps
)
SELECT product, elasticity, step AS best_step_pct, rev AS revenue_change_pct FROM ranked WHERE rk = 1
