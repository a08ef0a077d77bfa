-- The expense table as of commit version 120.
{versioned}
, last AS (
  SELECT expense_id, arg_max_null(op, (commit_version, change_id)) AS op,
         arg_max_null(amount, (commit_version, change_id)) AS amount,
         arg_max_null(expense_type, (commit_version, change_id)) AS expense_type,
         arg_max_null(gl_account, (commit_version, change_id)) AS gl_account,
         max(commit_version) AS version
  FROM ch WHERE commit_version <= 120 GROUP BY expense_id
)
SELECT expense_id, amount, expense_type, gl_account, version FROM last WHERE op <> 'delete'
