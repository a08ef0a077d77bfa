-- Account mapping after upserting valid save requests (latest per key wins).
WITH valid AS (
  SELECT request_id, received_at, regexp_replace(account, '^\s+|\s+$', '', 'g') AS account, regexp_replace(process_type, '^\s+|\s+$', '', 'g') AS process_type,
         regexp_replace(market, '^\s+|\s+$', '', 'g') AS market, regexp_replace(expense_type, '^\s+|\s+$', '', 'g') AS expense_type, imported
  FROM mapping_requests
  WHERE regexp_replace(coalesce(account, ''), '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(coalesce(process_type, ''), '^\s+|\s+$', '', 'g') <> ''
    AND regexp_replace(coalesce(market, ''), '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(coalesce(expense_type, ''), '^\s+|\s+$', '', 'g') <> ''
), latest AS (
  SELECT account, process_type, market,
         arg_max_null(request_id, (received_at, request_id)) AS ref,
         arg_max_null(expense_type, (received_at, request_id)) AS expense_type,
         arg_max_null(imported, (received_at, request_id)) AS imported
  FROM valid GROUP BY account, process_type, market
)
SELECT 'existing' AS origin, CAST(NULL AS BIGINT) AS ref, seq, account, process_type, market, expense_type, imported
FROM account_map m
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.account = m.account AND l.process_type = m.process_type
                  AND l.market = m.market)
UNION ALL
SELECT 'request', ref, CAST(NULL AS BIGINT), account, process_type, market, expense_type, imported FROM latest
