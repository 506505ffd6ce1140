SELECT CAST(row_number() OVER (ORDER BY elasticity ASC, product ASC) AS INTEGER) AS rank, product, elasticity, ci95_low, ci95_high, r2, n, avg_price, avg_demand, category FROM (
    SELECT * FROM stored_estimates WHERE reliable ORDER BY elasticity DESC, product DESC LIMIT 5
)
