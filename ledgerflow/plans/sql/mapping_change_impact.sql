-- Lines whose expense type changes with the saved mapping requests, scored under their old and their new one.
{key_types}
, valid AS (
  SELECT request_id, received_at, regexp_replace(account, '^\s+|\s+$', '', 'g') AS account, regexp_replace(process_type, '^\s+|\s+$', '', 'g') AS process_type,
         regexp_replace(market, '^\s+|\s+$', '', 'g') AS market, regexp_replace(expense_type, '^\s+|\s+$', '', 'g') AS expense_type
  FROM mapping_requests
), saved AS (
  SELECT account, process_type, market, arg_max(request_id, (received_at, request_id)) AS request_id,
         arg_max(expense_type, (received_at, request_id)) AS expense_type
  FROM valid WHERE account <> '' AND process_type <> '' AND market <> '' AND expense_type <> '' GROUP BY ALL
), after AS (
  SELECT 0 AS is_new, seq AS place, account, process_type, market, expense_type FROM account_map m ANTI JOIN saved s USING (account, process_type, market)
  UNION ALL
  SELECT CASE WHEN min(m.seq) IS NULL THEN 1 ELSE 0 END, coalesce(min(m.seq), any_value(s.request_id)), account, process_type, market, any_value(s.expense_type)
  FROM saved s LEFT JOIN account_map m USING (account, process_type, market) GROUP BY account, process_type, market
), new_types AS (
  SELECT market, account, arg_min_null(expense_type, (is_new, place)) AS expense_type FROM after
  WHERE account IS NOT NULL AND process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY') GROUP BY market, account
), changed AS (
  SELECT DISTINCT j.line_id, j.market, j.gl_account, coalesce(o.expense_type, '') AS old_type, coalesce(n.expense_type, '') AS new_type,
         list_filter(string_split(regexp_replace(lower(coalesce(j.journal_text, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' '),
                     lambda x: length(x) >= 2 AND x NOT IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')) AS toks
  FROM journal_lines j LEFT JOIN fw o ON o.market = j.market AND o.account = j.gl_account
  LEFT JOIN new_types n ON n.market = j.market AND n.account = j.gl_account
  WHERE coalesce(o.expense_type, '') <> coalesce(n.expense_type, '')
), lines_keyed AS (
  SELECT 2 * line_id AS line_id, market, old_type AS key, toks FROM changed
  UNION ALL SELECT 2 * line_id + 1, market, new_type, toks FROM changed
)
{nb_apply}
, predicted AS (WITH one AS (SELECT 1) {best_class})
SELECT c.line_id, c.market, c.gl_account, c.old_type AS old_expense_type, c.new_type AS new_expense_type,
       o.prediction AS old_prediction, n.prediction AS new_prediction
FROM changed c JOIN predicted o ON o.line_id = 2 * c.line_id JOIN predicted n ON n.line_id = 2 * c.line_id + 1
