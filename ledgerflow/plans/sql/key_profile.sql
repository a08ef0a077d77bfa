-- Rows, classes and smallest class per (market, key).
{labelled_keyed}
, per_class AS (
  SELECT market, expense_type AS key, tax_category, count(*) AS n_c FROM labelled
  WHERE trim(expense_type) <> '' GROUP BY ALL
)
SELECT market, key, sum(n_c)::BIGINT AS n_rows, count(*)::BIGINT AS n_classes, min(n_c)::BIGINT AS min_class_rows,
       count(*) > 1 AND min(n_c) >= 5 AS stratified, count(*) = 1 AS single_class
FROM per_class GROUP BY market, key
