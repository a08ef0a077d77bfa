-- (fragment) lines once per line_id with the parsed amount
WITH lines AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(amount_base, '^\s+|\s+$', '', 'g'),
                                        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN round(TRY_CAST(regexp_replace(amount_base, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 2)
            END AS amount
  FROM (SELECT DISTINCT * FROM journal_lines)
)
