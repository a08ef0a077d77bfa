-- Training rows whose label differs from the prediction of a model trained on the other four fifths of their key.
{labelled_keyed}
, own AS (
  SELECT market, expense_type AS key, row_id, tax_category AS class,
         list_filter(string_split(regexp_replace(lower(coalesce(journal_text, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' '),
                     lambda x: length(x) >= 2 AND x NOT IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')) AS toks,
         (row_number() OVER (PARTITION BY market, expense_type ORDER BY row_id) - 1) % 5 AS fold
  FROM labelled WHERE trim(expense_type) <> ''
  QUALIFY bool_or(len(toks) > 0) OVER (PARTITION BY market, expense_type)
      AND min(tax_category) OVER (PARTITION BY market, expense_type) <> max(tax_category) OVER (PARTITION BY market, expense_type)
), keyed AS (
  SELECT market, f.fold || '_' || key AS key, row_id, class, toks FROM own JOIN range(5) f(fold) ON f.fold <> own.fold
), key_types AS (SELECT DISTINCT market, key, 'trained' AS type FROM keyed),
lines_keyed AS (SELECT row_id AS line_id, market, fold || '_' || key AS key, toks FROM own)
{nb_apply}
, predicted AS (WITH one AS (SELECT 1) {best_class})
SELECT o.row_id, o.market, o.key, o.class AS tax_category, p.prediction, p.confidence, coalesce(l.probability, 0) AS label_probability
FROM own o JOIN predicted p ON p.line_id = o.row_id LEFT JOIN probs l ON l.line_id = o.row_id AND l.class = o.class
WHERE p.prediction <> o.class
