-- (fragment) landed CSV records split into fields, checked and typed
WITH split AS (
  SELECT *, list_transform(regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS f
  FROM expense_landing WHERE record <> 'expense_id,amount,expense_type,gl_account,entity_bu,posted_on,note'
), typed AS (
  SELECT *, len(f) = 7 AS n_ok,
         CASE WHEN len(f) = 7 AND f[1] <> '' AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS id_v,
         CASE WHEN len(f) = 7 AND f[2] <> '' AND regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
              THEN TRY_CAST(trim(f[2]) AS DECIMAL(18,2)) END AS amt_v,
         CASE WHEN len(f) = 7 AND f[6] <> '' AND regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(f[6], '%Y-%m-%d') AS DATE) END AS date_v
  FROM split
), checked AS (
  SELECT *, CASE WHEN NOT n_ok THEN 'field_count'
                 WHEN f[1] <> '' AND id_v IS NULL THEN 'expense_id'
                 WHEN f[2] <> '' AND amt_v IS NULL THEN 'amount'
                 WHEN f[6] <> '' AND date_v IS NULL THEN 'posted_on' END AS reason
  FROM typed
), bronze AS (
  SELECT landing_id, file_name, line_no, load_batch, id_v AS expense_id, amt_v AS amount, f[3] AS expense_type,
         f[4] AS gl_account, f[5] AS entity_bu, date_v AS posted_on, nullif(f[7], '') AS note, landed_at
  FROM checked WHERE reason IS NULL
), silver AS (
  SELECT expense_id,
         arg_max_null(amount, (landed_at, landing_id)) AS amount,
         arg_max_null(regexp_replace(expense_type, '^\s+|\s+$', '', 'g'), (landed_at, landing_id)) AS expense_type,
         arg_max_null(posted_on, (landed_at, landing_id)) AS posted_on,
         arg_max_null(file_name, (landed_at, landing_id)) AS file_name,
         arg_max_null(load_batch, (landed_at, landing_id)) AS load_batch
  FROM bronze WHERE expense_id IS NOT NULL GROUP BY expense_id
)
