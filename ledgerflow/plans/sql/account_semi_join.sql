-- Journal lines whose account is mapped for their market (each input row once).
SELECT line_id, market, mtd_period, document_number, gl_account, journal_text, amount_base
FROM journal_lines l
WHERE EXISTS (SELECT 1 FROM account_map m
              WHERE m.market = l.market AND m.account = l.gl_account
                AND m.process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY'))
