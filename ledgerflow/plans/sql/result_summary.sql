-- Lines received, kept, keyed and with text per market.
WITH fw AS (
  SELECT market, account, arg_min_null(expense_type, seq) AS expense_type
  FROM account_map
  WHERE account IS NOT NULL AND process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY')
  GROUP BY market, account
), l AS (SELECT DISTINCT line_id, market, gl_account, journal_text FROM journal_lines)
SELECT l.market, count(*) AS lines_in,
       count(*) FILTER (WHERE fw.account IS NOT NULL) AS lines_kept,
       count(*) FILTER (WHERE fw.account IS NOT NULL AND trim(coalesce(fw.expense_type, '')) <> '') AS lines_keyed,
       count(*) FILTER (WHERE fw.account IS NOT NULL AND trim(coalesce(l.journal_text, '')) <> '') AS lines_with_text
FROM l LEFT JOIN fw ON fw.market = l.market AND fw.account = l.gl_account
GROUP BY l.market
