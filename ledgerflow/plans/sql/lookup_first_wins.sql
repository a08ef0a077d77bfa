-- First-wins expense type per distinct training row.
WITH fw AS (
  SELECT market, account, arg_min_null(expense_type, seq) AS expense_type, min(seq) AS seq
  FROM account_map
  WHERE account IS NOT NULL AND process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY')
  GROUP BY market, account
), t AS (SELECT DISTINCT row_id, market, gl_account FROM journal_training)
SELECT t.row_id, t.market, t.gl_account, coalesce(fw.expense_type, '') AS expense_type, fw.seq AS map_seq
FROM t LEFT JOIN fw ON fw.market = t.market AND fw.account = t.gl_account
