-- (fragment) request bodies parsed: parsed flag, key presence and typed fields
WITH req AS (
  SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS parsed FROM correction_requests
), req_fields AS (
  SELECT request_id, batch_id, record_index, kind, received_at, parsed,
         CASE WHEN parsed THEN json_extract_string(body, '$.MTDPeriod') END AS mtd_period,
         CASE WHEN parsed THEN json_extract_string(body, '$.DocumentNumber') END AS document_number,
         CASE WHEN parsed THEN json_extract_string(body, '$.GLAccount') END AS gl_account,
         CASE WHEN parsed THEN json_extract_string(body, '$.PostingItem') END AS posting_item,
         CASE WHEN parsed THEN json_extract_string(body, '$.Ledger') END AS ledger,
         CASE WHEN parsed THEN json_extract_string(body, '$."Entity/BU"') END AS entity_bu,
         CASE WHEN parsed THEN json_extract_string(body, '$.SourceDocumentNo') END AS source_document_no,
         CASE WHEN parsed THEN json_extract_string(body, '$.Prediction') END AS prediction,
         CASE WHEN parsed THEN json_extract_string(body, '$.ModelPrediction') END AS model_prediction,
         CASE WHEN parsed THEN json_extract_string(body, '$.Reviewer') END AS reviewer,
         CASE WHEN parsed THEN json_extract_string(body, '$.Comment') END AS comment,
         CASE WHEN parsed THEN TRY_CAST(json_extract_string(body, '$.Confidence') AS DOUBLE) END AS confidence,
         CASE WHEN parsed THEN len(list_filter(['MTDPeriod', 'DocumentNumber', 'GLAccount', 'PostingItem', 'Ledger',
                                                'Entity/BU', 'SourceDocumentNo'],
                                               lambda k: NOT list_contains(json_keys(body), k)))
              ELSE 7 END AS missing_keys
  FROM req
)
