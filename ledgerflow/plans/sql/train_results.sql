-- Per-key training report: outcome, hold-out sizes and scores of every (market, key).
{holdout_eval}
SELECT market, key, type, n_rows, CAST(train_size AS BIGINT) AS train_size, CAST(test_size AS BIGINT) AS test_size,
       test_accuracy, test_f1_macro, class_found
FROM results
