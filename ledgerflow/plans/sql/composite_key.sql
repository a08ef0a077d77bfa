-- Model key: first-wins expense type and ledger joined with '_'.
WITH fw AS (
  SELECT market, account, arg_min_null(expense_type, seq) AS expense_type
  FROM account_map
  WHERE account IS NOT NULL AND process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY')
  GROUP BY market, account
), t AS (SELECT DISTINCT row_id, market, gl_account, ledger FROM journal_training)
SELECT t.row_id, t.market, coalesce(fw.expense_type, '') || '_' || coalesce(t.ledger, '') AS key
FROM t LEFT JOIN fw ON fw.market = t.market AND fw.account = t.gl_account
