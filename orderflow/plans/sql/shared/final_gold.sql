SELECT * FROM gold_order_batches
WHERE ends_with(file_path, '.parquet') AND NOT contains(file_path, '/_temporary/')
    AND NOT starts_with(file_path, '_')
