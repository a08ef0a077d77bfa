-- (fragment) applying changes of the expense log
WITH ch AS (
  SELECT * REPLACE (lower(trim(op)) AS op) FROM expense_log
  WHERE lower(trim(op)) IN ('insert', 'update', 'upsert', 'delete')
)
