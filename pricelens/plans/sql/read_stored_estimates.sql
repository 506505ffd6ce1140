SELECT * FROM stored_estimates
