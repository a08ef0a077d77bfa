-- Cleaned journal text and its token count, once per line (default seasonal words).
WITH l AS (SELECT DISTINCT line_id, journal_text FROM journal_lines),
w AS (SELECT line_id, list_filter(string_split(regexp_replace(lower(coalesce(journal_text, '')), '[^\p{L}\p{N}_]', ' ', 'g'), ' '),
                                  lambda x: x <> '' AND x NOT IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')) AS words
      FROM l)
SELECT line_id, array_to_string(words, ' ') AS cleaned, CAST(len(list_filter(words, lambda x: length(x) >= 2)) AS INTEGER) AS n_tokens
FROM w
