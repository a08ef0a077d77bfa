-- Per-market summary of a training run.
{holdout_eval}
SELECT market, count(*) AS groups, count(*) FILTER (WHERE type IN ('trained', 'single_class')) AS models,
       count(*) FILTER (WHERE type = 'trained') AS multi_class, count(*) FILTER (WHERE type = 'single_class') AS single_class,
       CAST(coalesce(sum(n_rows) FILTER (WHERE type IN ('trained', 'single_class')), 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(sum(train_size), 0) AS BIGINT) AS train_rows, CAST(coalesce(sum(test_size), 0) AS BIGINT) AS test_rows,
       avg(test_accuracy) FILTER (WHERE type = 'trained') AS mean_accuracy,
       avg(test_f1_macro) FILTER (WHERE type = 'trained') AS mean_f1
FROM results GROUP BY market
