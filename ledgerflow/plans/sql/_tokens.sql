-- (fragment) keyed training rows with their tokens (default seasonal words)
{labelled_keyed}
, keyed AS (
  SELECT market, expense_type AS key, row_id, tax_category AS class, journal_text,
         list_filter(string_split(regexp_replace(lower(coalesce(journal_text, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' '),
                     lambda x: length(x) >= 2 AND x NOT IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')) AS toks
  FROM labelled WHERE trim(expense_type) <> ''
)
