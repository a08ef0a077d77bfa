-- Metric rows per market: one per key, the unmatched-account count, and summary totals.
{holdout_eval}
, per_key AS (
  SELECT market, key AS name,
         CAST(CASE type WHEN 'trained' THEN 1 WHEN 'single_class' THEN 100 ELSE 200 END
              + row_number() OVER (PARTITION BY market, CASE type WHEN 'trained' THEN 1 WHEN 'single_class' THEN 100 ELSE 200 END
                                   ORDER BY key) - 1 AS INTEGER) AS step,
         CASE WHEN type = 'trained' THEN test_accuracy ELSE 0.0 END AS value,
         CASE type WHEN 'trained' THEN 'TRAINED'
                   WHEN 'single_class' THEN 'SINGLE_CLASS : only ' || class_found || ' found'
                   WHEN 'skipped_vocab' THEN 'SKIPPED : empty vocabulary after preprocessing'
                   ELSE 'SKIPPED : empty text' END AS remarks
  FROM results
), unmatched AS (
  SELECT market, 'unmatched_accounts' AS name, 0 AS step, CAST(count(DISTINCT gl_account) + max(CASE WHEN gl_account IS NULL THEN 1 ELSE 0 END) AS DOUBLE) AS value, 'UNMATCHED' AS remarks
  FROM labelled WHERE expense_type IS NULL OR trim(expense_type) = ''
  GROUP BY market
), summary AS (
  SELECT market, count(*) AS groups, count(*) FILTER (WHERE type IN ('trained', 'single_class')) AS models,
         count(*) FILTER (WHERE type = 'trained') AS multi_class, count(*) FILTER (WHERE type = 'single_class') AS single_class,
         coalesce(sum(n_rows) FILTER (WHERE type IN ('trained', 'single_class')), 0) AS rows_loaded,
         coalesce(sum(train_size), 0) AS train_rows, coalesce(sum(test_size), 0) AS test_rows
  FROM results GROUP BY market
), totals AS (
  SELECT market, name, 9999 AS step, CAST(value AS DOUBLE) AS value, 'SUMMARY' AS remarks FROM summary
  UNPIVOT (value FOR name IN (groups AS 'Total_key_groups', models AS 'Total_models_saved',
                              multi_class AS 'Total_multiclass_groups', single_class AS 'Total_singleclass_groups',
                              rows_loaded AS 'Total_rows_loaded', train_rows AS 'Total_train_records',
                              test_rows AS 'Total_test_records'))
)
SELECT market, name, step, value, remarks FROM per_key
UNION ALL SELECT market, name, CAST(step AS INTEGER), value, remarks FROM unmatched
UNION ALL SELECT market, name, CAST(step AS INTEGER), value, remarks FROM totals
