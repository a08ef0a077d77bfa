-- Changes that return the current expense table to version 100.
{versioned}
, a AS (
  SELECT expense_id, arg_max_null(op, (commit_version, change_id)) AS op,
         arg_max_null(amount, (commit_version, change_id)) AS amount,
         arg_max_null(expense_type, (commit_version, change_id)) AS expense_type,
         arg_max_null(gl_account, (commit_version, change_id)) AS gl_account
  FROM ch WHERE commit_version <= 100 GROUP BY expense_id
), b AS (
  SELECT expense_id, arg_max_null(op, (commit_version, change_id)) AS op,
         arg_max_null(amount, (commit_version, change_id)) AS amount,
         arg_max_null(expense_type, (commit_version, change_id)) AS expense_type,
         arg_max_null(gl_account, (commit_version, change_id)) AS gl_account
  FROM ch GROUP BY expense_id
), aa AS (SELECT * FROM a WHERE op <> 'delete'), bb AS (SELECT * FROM b WHERE op <> 'delete')
SELECT coalesce(aa.expense_id, bb.expense_id) AS expense_id,
       CASE WHEN aa.expense_id IS NOT NULL THEN 'upsert' ELSE 'delete' END AS op,
       aa.amount, aa.expense_type, aa.gl_account
FROM aa FULL JOIN bb ON aa.expense_id = bb.expense_id
WHERE aa.expense_id IS NULL OR bb.expense_id IS NULL
   OR aa.amount IS DISTINCT FROM bb.amount OR aa.expense_type IS DISTINCT FROM bb.expense_type
   OR aa.gl_account IS DISTINCT FROM bb.gl_account
