-- Lines of the clearing account posted in June 2025, and lines of one document.
WITH lines AS (
  SELECT DISTINCT line_id, market, mtd_period, document_number, gl_account,
         CAST(CASE WHEN regexp_full_match(posting_date, '[0-9]{8}') THEN try_strptime(posting_date, '%Y%m%d')
                   WHEN regexp_full_match(posting_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(posting_date, '%d.%m.%Y') END AS DATE) AS posted_on,
         journal_text, amount_base, extracted_at
  FROM journal_lines
)
SELECT 'clearing' AS search, * FROM lines WHERE gl_account = '0000219900' AND posted_on BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
UNION ALL
SELECT 'document', * FROM lines WHERE document_number = '1900000007'
