-- Lines per market under a trained model, a single-class model, or none.
{key_types}
, fwl AS (
  SELECT market, account, arg_min_null(expense_type, seq) AS expense_type FROM account_map
  WHERE account IS NOT NULL AND process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY') GROUP BY market, account
), l AS (
  SELECT DISTINCT j.line_id, j.market, coalesce(f.expense_type, '') AS key
  FROM journal_lines j LEFT JOIN fwl f ON f.market = j.market AND f.account = j.gl_account
)
SELECT l.market, count(*) AS n_lines, count(*) FILTER (WHERE t.type = 'trained') AS n_trained,
       count(*) FILTER (WHERE t.type = 'single_class') AS n_single,
       count(*) FILTER (WHERE t.type IS NULL OR t.type NOT IN ('trained', 'single_class')) AS n_none
FROM l LEFT JOIN key_types t ON t.market = l.market AND t.key = l.key
GROUP BY l.market
