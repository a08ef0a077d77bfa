-- Lines and amounts per market, period and first-wins expense type.
{amount}
, fw AS (
  SELECT market, account, arg_min_null(expense_type, seq) AS expense_type
  FROM account_map
  WHERE account IS NOT NULL AND process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY')
  GROUP BY market, account
)
SELECT l.market, l.mtd_period, coalesce(fw.expense_type, '') AS expense_type, count(*) AS n_lines,
       coalesce(sum(l.amount), 0)::DECIMAL(28,2) AS total_amount, count(*) FILTER (WHERE l.amount IS NULL) AS n_null_amount
FROM lines l LEFT JOIN fw ON fw.market = l.market AND fw.account = l.gl_account
GROUP BY ALL
