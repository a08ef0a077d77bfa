-- Latest extraction per business key (null equals null), ties by larger line id.
SELECT arg_max_null(line_id, (extracted_at, line_id)) AS line_id,
       arg_max_null(market, (extracted_at, line_id)) AS market,
       mtd_period, document_number, gl_account, posting_item, ledger, entity_bu, source_document_no,
       arg_max_null(journal_text, (extracted_at, line_id)) AS journal_text,
       arg_max_null(amount_base, (extracted_at, line_id)) AS amount_base,
       max(extracted_at) AS extracted_at
FROM journal_lines
GROUP BY mtd_period, document_number, gl_account, posting_item, ledger, entity_bu, source_document_no
