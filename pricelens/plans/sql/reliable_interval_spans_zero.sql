SELECT product, elasticity, ci95_low, ci95_high, r2, n FROM stored_estimates
WHERE reliable AND ci95_low <= 0 AND ci95_high >= 0
