SELECT CAST(rank AS INTEGER) AS rank, product, elasticity, ci95_low, ci95_high, r2, n, avg_price, avg_demand, category FROM (
    SELECT row_number() OVER (ORDER BY elasticity ASC, product ASC) AS rank, *
    FROM stored_estimates WHERE reliable
) WHERE rank <= 5
