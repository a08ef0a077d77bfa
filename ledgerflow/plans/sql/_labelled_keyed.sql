-- (fragment) labelled training rows once per row_id with their first-wins expense type
WITH fw AS (
  SELECT market, account, arg_min_null(expense_type, seq) AS expense_type
  FROM account_map
  WHERE account IS NOT NULL AND process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY')
  GROUP BY market, account
), t AS (SELECT DISTINCT * FROM journal_training),
labelled AS (
  SELECT t.*, coalesce(fw.expense_type, '') AS expense_type
  FROM t LEFT JOIN fw ON fw.market = t.market AND fw.account = t.gl_account
  WHERE t.tax_category IS NOT NULL AND trim(t.tax_category) <> ''
    AND (t.tax_category IN ('Deductible', 'Non-deductible')
         OR (t.market IN ('EU2', 'AP3') AND t.tax_category IN ('1 year', '3 years')))
)
