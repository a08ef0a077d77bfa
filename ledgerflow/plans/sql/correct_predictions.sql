-- Accepted prediction overwrites (whole batches), latest record per seven-column key.
{requests}
, k AS (SELECT * FROM req_fields WHERE kind = 'prediction'),
bad AS (SELECT DISTINCT batch_id FROM k WHERE NOT parsed OR missing_keys > 0)
SELECT mtd_period, document_number, gl_account, posting_item, ledger, entity_bu, source_document_no,
       arg_max_null(prediction, (received_at, batch_id, record_index)) AS prediction,
       arg_max_null(confidence, (received_at, batch_id, record_index)) AS confidence,
       arg_max_null(batch_id, (received_at, batch_id, record_index)) AS batch_id,
       max(received_at) AS received_at
FROM k WHERE batch_id NOT IN (SELECT batch_id FROM bad)
GROUP BY mtd_period, document_number, gl_account, posting_item, ledger, entity_bu, source_document_no
