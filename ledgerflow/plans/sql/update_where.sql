-- Current expense table with Fuel over 500.00 moved to Travel in the next version.
{versioned}
, last AS (
  SELECT expense_id, arg_max_null(op, (commit_version, change_id)) AS op,
         arg_max_null(amount, (commit_version, change_id)) AS amount,
         arg_max_null(expense_type, (commit_version, change_id)) AS expense_type,
         arg_max_null(gl_account, (commit_version, change_id)) AS gl_account,
         max(commit_version) AS version
  FROM ch GROUP BY expense_id
), cur AS (SELECT *, coalesce(expense_type = 'Fuel' AND amount > 500.00, false) AS changed FROM last WHERE op <> 'delete')
SELECT expense_id, amount, CASE WHEN changed THEN 'Travel' ELSE expense_type END AS expense_type, gl_account, changed,
       CASE WHEN changed THEN (SELECT max(commit_version) FROM expense_log) + 1 ELSE version END AS version
FROM cur
