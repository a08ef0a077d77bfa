-- Request bodies as typed records with parse flag and absent-key count.
{requests}
SELECT request_id, batch_id, record_index, kind, parsed, mtd_period, document_number, gl_account, posting_item,
       ledger, entity_bu, source_document_no, prediction, model_prediction, reviewer, comment, confidence,
       CAST(missing_keys AS INTEGER) AS missing_keys
FROM req_fields
