-- Prediction and confidence per line with keys of expense type and ledger; EU2 and AP3 also leave out quarters.
{labelled_keyed}
, stop AS (
  SELECT market, ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']
                 || CASE WHEN market IN ('EU2', 'AP3') THEN ['q1','q2','q3','q4'] ELSE [] END AS words
  FROM (SELECT market FROM journal_lines UNION SELECT market FROM journal_training)
), keyed AS (
  SELECT l.market, expense_type || '_' || coalesce(ledger, '') AS key, row_id, tax_category AS class,
         list_filter(string_split(regexp_replace(lower(coalesce(journal_text, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' '),
                     lambda x: length(x) >= 2 AND NOT list_contains(s.words, x)) AS toks
  FROM labelled l JOIN stop s USING (market) WHERE trim(expense_type) <> ''
)
{types}
, lines_keyed AS (
  SELECT DISTINCT j.line_id, j.market, coalesce(f.expense_type, '') || '_' || coalesce(j.ledger, '') AS key,
         list_filter(string_split(regexp_replace(lower(coalesce(j.journal_text, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' '),
                     lambda x: length(x) >= 2 AND NOT list_contains(s.words, x)) AS toks
  FROM journal_lines j JOIN stop s USING (market) LEFT JOIN fw f ON f.market = j.market AND f.account = j.gl_account
)
{nb_apply}
{best_class}