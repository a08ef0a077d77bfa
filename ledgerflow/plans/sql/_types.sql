-- (fragment) outcome type of training for each key of keyed
, key_types AS (
  SELECT market, key, count(*) AS n_rows, count(DISTINCT class) AS n_classes, bool_or(len(toks) > 0) AS has_token,
         CASE WHEN NOT bool_or(len(toks) > 0) THEN 'skipped_vocab'
              WHEN count(DISTINCT class) = 1 THEN 'single_class' ELSE 'trained' END AS type
  FROM keyed GROUP BY market, key
)
