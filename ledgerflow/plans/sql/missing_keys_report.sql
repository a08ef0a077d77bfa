-- Unparsable bodies, absent and null key fields per request, and whether the batch is rejected.
WITH req AS (
  SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS parsed FROM correction_requests
), keys(key_name) AS (VALUES ('MTDPeriod'), ('DocumentNumber'), ('GLAccount'), ('PostingItem'), ('Ledger'),
                              ('Entity/BU'), ('SourceDocumentNo')),
problems AS (
  SELECT request_id, batch_id, record_index, kind, '(body)' AS key_name, 'unparsable' AS reason FROM req WHERE NOT parsed
  UNION ALL
  SELECT r.request_id, r.batch_id, r.record_index, r.kind, k.key_name,
         CASE WHEN NOT list_contains(json_keys(r.body), k.key_name) THEN 'absent' ELSE 'null' END
  FROM req r, keys k
  WHERE r.parsed AND (NOT list_contains(json_keys(r.body), k.key_name)
                      OR json_type(r.body, '$."' || k.key_name || '"') = 'NULL')
)
SELECT p.*, p.batch_id IN (SELECT batch_id FROM problems WHERE reason IN ('absent', 'unparsable')) AS batch_rejected
FROM problems p
