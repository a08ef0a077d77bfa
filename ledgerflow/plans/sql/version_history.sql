-- Changes, deletes, live rows and commit times per version.
{versioned}
, versions AS (
  SELECT commit_version, count(*) AS n_changes,
         count(*) FILTER (WHERE lower(trim(op)) = 'delete') AS n_deletes,
         min(committed_at) AS first_commit, max(committed_at) AS last_commit
  FROM expense_log GROUP BY commit_version
)
SELECT v.commit_version, v.n_changes, v.n_deletes,
       (SELECT count(*) FROM (
          SELECT expense_id, arg_max_null(op, (commit_version, change_id)) AS op FROM ch
          WHERE ch.commit_version <= v.commit_version GROUP BY expense_id) s WHERE s.op <> 'delete') AS live_rows,
       v.first_commit, v.last_commit
FROM versions v
