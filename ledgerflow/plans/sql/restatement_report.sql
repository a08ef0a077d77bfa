-- Business keys with two or more line ids: first and latest versions.
SELECT mtd_period, document_number, gl_account, posting_item, ledger, entity_bu, source_document_no,
       count(DISTINCT line_id) AS n_versions,
       arg_min_null(line_id, (extracted_at, line_id)) AS first_line_id,
       arg_max_null(line_id, (extracted_at, line_id)) AS last_line_id,
       arg_min_null(amount_base, (extracted_at, line_id)) AS first_amount,
       arg_max_null(amount_base, (extracted_at, line_id)) AS last_amount
FROM journal_lines
GROUP BY mtd_period, document_number, gl_account, posting_item, ledger, entity_bu, source_document_no
HAVING count(DISTINCT line_id) >= 2
