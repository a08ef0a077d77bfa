-- The versioned expense table after merging the landed rows that are newer than the last change of their id.
{landing}
, landed AS (
  SELECT expense_id, arg_max_null(b.gl_account, (b.landed_at, b.landing_id)) AS gl_account, max(b.landed_at) AS landed_at
  FROM bronze b WHERE expense_id IS NOT NULL GROUP BY expense_id
), source AS (
  SELECT s.expense_id, s.amount, s.expense_type, l.gl_account, l.landed_at FROM silver s JOIN landed l USING (expense_id)
), last AS (
  SELECT expense_id, max(commit_version) AS version,
         arg_max_null({'op': lower(trim(op)), 'amount': amount, 'expense_type': expense_type, 'gl_account': gl_account,
                       'committed_at': committed_at}, (commit_version, change_id)) AS o
  FROM expense_log WHERE lower(trim(op)) IN ('insert', 'update', 'upsert', 'delete') GROUP BY expense_id
), joined AS (
  SELECT coalesce(l.expense_id, s.expense_id) AS expense_id, l.o, l.version, s.amount, s.expense_type, s.gl_account,
         s.expense_id IS NOT NULL AND (l.expense_id IS NULL OR s.landed_at > l.o.committed_at) AS applies,
         l.expense_id IS NOT NULL AND l.o.op <> 'delete' AS live
  FROM last l FULL JOIN source s ON s.expense_id = l.expense_id
), judged AS (
  SELECT *, CASE WHEN applies AND NOT live THEN 'insert'
                 WHEN applies AND (amount IS DISTINCT FROM o.amount OR expense_type IS DISTINCT FROM o.expense_type
                                   OR gl_account IS DISTINCT FROM o.gl_account) THEN 'update' ELSE 'none' END AS change
  FROM joined
)
SELECT expense_id, CASE WHEN change = 'none' THEN o.amount ELSE amount END AS amount,
       CASE WHEN change = 'none' THEN o.expense_type ELSE expense_type END AS expense_type,
       CASE WHEN change = 'none' THEN o.gl_account ELSE gl_account END AS gl_account,
       CASE WHEN change = 'none' THEN version ELSE (SELECT max(commit_version) + 1 FROM expense_log) END AS version, change
FROM judged WHERE live OR change <> 'none'
