-- Journal lines joined to every applicable mapping row of their market.
SELECT l.line_id, l.market, l.gl_account, m.seq AS map_seq, m.process_type, m.expense_type
FROM journal_lines l
LEFT JOIN account_map m
  ON m.market = l.market AND m.account = l.gl_account
 AND m.process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY')
