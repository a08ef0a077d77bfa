-- The expense type that most lines of each unmapped account suggest by their texts, with one model per market.
WITH fw AS (
  SELECT market, account, arg_min_null(expense_type, seq) AS expense_type
  FROM account_map
  WHERE account IS NOT NULL AND process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY')
  GROUP BY market, account
), keyed AS (
  SELECT t.market, t.market AS key, t.row_id, regexp_replace(fw.expense_type, '^\s+|\s+$', '', 'g') AS class,
         list_filter(string_split(regexp_replace(lower(coalesce(journal_text, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' '),
                     lambda x: length(x) >= 2 AND x NOT IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')) AS toks
  FROM (SELECT DISTINCT row_id, market, gl_account, journal_text FROM journal_training) t
  JOIN fw ON fw.market = t.market AND fw.account = t.gl_account
  WHERE trim(fw.expense_type) <> ''
)
{types}
, lines_keyed AS (
  SELECT DISTINCT j.line_id, j.market, j.market AS key, j.gl_account,
         list_filter(string_split(regexp_replace(lower(coalesce(j.journal_text, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' '),
                     lambda x: length(x) >= 2 AND x NOT IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')) AS toks
  FROM journal_lines j LEFT JOIN fw ON fw.market = j.market AND fw.account = j.gl_account
  WHERE j.gl_account IS NOT NULL AND coalesce(trim(fw.expense_type), '') = ''
)
{nb_apply}
, chosen AS (
  SELECT line_id, class, row_number() OVER (PARTITION BY line_id ORDER BY probability DESC, class) AS rk
  FROM probs WHERE line_id IN (SELECT line_id FROM lw)
), votes AS (
  SELECT l.market, l.gl_account, c.class, count(*) AS n
  FROM lines_keyed l JOIN chosen c ON c.line_id = l.line_id AND c.rk = 1 GROUP BY ALL
), best AS (
  SELECT *, row_number() OVER (PARTITION BY market, gl_account ORDER BY n DESC, class) AS rk FROM votes
), accounts AS (SELECT market, gl_account, count(*) AS n_lines FROM lines_keyed GROUP BY ALL)
SELECT a.market, a.gl_account, a.n_lines, b.class AS suggestion, coalesce(b.n, 0) AS n_votes
FROM accounts a LEFT JOIN best b ON b.market = a.market AND b.gl_account = a.gl_account AND b.rk = 1
