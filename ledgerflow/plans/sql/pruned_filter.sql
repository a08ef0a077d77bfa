-- Lines of market LA4 and period 2025006.
SELECT line_id, market, mtd_period, document_number, gl_account, journal_text, amount_base, extracted_at
FROM journal_lines WHERE market = 'LA4' AND mtd_period = '2025006'
