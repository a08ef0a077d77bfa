-- Accepted landed CSV records, typed.
{landing}
SELECT landing_id, file_name, line_no, load_batch, expense_id, amount, expense_type, gl_account, entity_bu, posted_on, note
FROM bronze
