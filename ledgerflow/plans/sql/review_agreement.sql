-- Per label: reviews naming it, model predictions naming it, agreements, precision, recall, F1.
{requests}
, k AS (SELECT * FROM req_fields WHERE kind = 'review'),
bad AS (SELECT DISTINCT batch_id FROM k WHERE NOT parsed OR missing_keys > 0),
latest AS (
  SELECT arg_max_null(prediction, (received_at, batch_id, record_index)) AS prediction,
         arg_max_null(model_prediction, (received_at, batch_id, record_index)) AS model_prediction
  FROM k WHERE batch_id NOT IN (SELECT batch_id FROM bad)
  GROUP BY mtd_period, document_number, gl_account, posting_item, ledger, entity_bu, source_document_no
), rv AS (SELECT * FROM latest WHERE prediction IS NOT NULL AND model_prediction IS NOT NULL),
labels AS (SELECT prediction AS label FROM rv UNION SELECT model_prediction FROM rv),
c AS (
  SELECT l.label, count(*) FILTER (WHERE rv.prediction = l.label) AS n_reviewed,
         count(*) FILTER (WHERE rv.model_prediction = l.label) AS n_model,
         count(*) FILTER (WHERE rv.prediction = l.label AND rv.model_prediction = l.label) AS n_agree
  FROM labels l, rv GROUP BY l.label
), pr AS (
  SELECT *, CASE WHEN n_model > 0 THEN n_agree / n_model ELSE 0 END AS precision,
            CASE WHEN n_reviewed > 0 THEN n_agree / n_reviewed ELSE 0 END AS recall FROM c
)
SELECT label, n_reviewed, n_model, n_agree, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM pr
