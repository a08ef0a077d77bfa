-- Corrected keys and lines per market and period; corrections matching no line on a null row.
{requests}
, k AS (SELECT * FROM req_fields WHERE kind = 'prediction'),
bad AS (SELECT DISTINCT batch_id FROM k WHERE NOT parsed OR missing_keys > 0),
corr AS (
  SELECT DISTINCT mtd_period, document_number, gl_account, posting_item, ledger, entity_bu, source_document_no
  FROM k WHERE batch_id NOT IN (SELECT batch_id FROM bad)
), m AS (
  SELECT l.market, l.mtd_period, l.line_id, c.* EXCLUDE (mtd_period), l.mtd_period AS c_period
  FROM journal_lines l JOIN corr c
    ON l.mtd_period = c.mtd_period AND l.document_number = c.document_number AND l.gl_account = c.gl_account
   AND l.posting_item = c.posting_item AND l.ledger = c.ledger AND l.entity_bu = c.entity_bu
   AND l.source_document_no = c.source_document_no
)
SELECT market, mtd_period,
       count(DISTINCT (c_period, document_number, gl_account, posting_item, ledger, entity_bu, source_document_no)) AS n_keys,
       count(DISTINCT line_id) AS n_lines
FROM m GROUP BY market, mtd_period
UNION ALL
SELECT NULL, NULL, count(*), 0 FROM corr c
WHERE NOT EXISTS (SELECT 1 FROM journal_lines l
                  WHERE l.mtd_period = c.mtd_period AND l.document_number = c.document_number AND l.gl_account = c.gl_account
                    AND l.posting_item = c.posting_item AND l.ledger = c.ledger AND l.entity_bu = c.entity_bu
                    AND l.source_document_no = c.source_document_no)
