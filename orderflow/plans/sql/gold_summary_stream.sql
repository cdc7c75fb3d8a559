SELECT * FROM silver_batch_sums
