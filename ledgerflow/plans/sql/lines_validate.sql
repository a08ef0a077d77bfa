-- Lines failing the scoring schema, with every reason in check order.
WITH l AS (SELECT DISTINCT line_id, market, gl_account, amount_base, posting_date, journal_text FROM journal_lines),
c AS (
  SELECT line_id, market, list_filter([
    CASE WHEN gl_account IS NULL OR NOT regexp_full_match(gl_account, '[0-9]{10}') THEN 'gl_account' END,
    CASE WHEN NOT coalesce(regexp_full_match(regexp_replace(amount_base, '^\s+|\s+$', '', 'g'),
                                             '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           AND TRY_CAST(round(TRY_CAST(regexp_replace(amount_base, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) IS NOT NULL, false)
         THEN 'amount' END,
    CASE WHEN posting_date IS NOT NULL AND NOT coalesce(regexp_full_match(posting_date, '[0-9]{8}')
                                                        AND try_strptime(posting_date, '%Y%m%d') IS NOT NULL, false)
         THEN 'posting_date' END,
    CASE WHEN journal_text IS NULL THEN 'text' END], lambda x: x IS NOT NULL) AS reasons
  FROM l
)
SELECT line_id, market, reasons FROM c WHERE len(reasons) > 0
