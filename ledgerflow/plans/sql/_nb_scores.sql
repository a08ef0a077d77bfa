-- (fragment) naive Bayes models of trained keys and class probabilities of every journal line under them
{key_types}
, fwl AS (
  SELECT market, account, arg_min_null(expense_type, seq) AS expense_type FROM account_map
  WHERE account IS NOT NULL AND process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY') GROUP BY market, account
), lines_keyed AS (
  SELECT DISTINCT j.line_id, j.market, coalesce(f.expense_type, '') AS key,
         list_filter(string_split(regexp_replace(lower(coalesce(j.journal_text, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' '),
                              lambda x: length(x) >= 2 AND x NOT IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')) AS toks
  FROM journal_lines j LEFT JOIN fwl f ON f.market = j.market AND f.account = j.gl_account
)
{nb_apply}
