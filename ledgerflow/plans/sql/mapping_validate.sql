-- Missing required fields of every mapping save request.
SELECT request_id, batch_id, missing = '' AS valid, missing FROM (
  SELECT request_id, batch_id, array_to_string(list_filter([
      CASE WHEN account IS NULL OR trim(account) = '' THEN 'account' END,
      CASE WHEN process_type IS NULL OR trim(process_type) = '' THEN 'process_type' END,
      CASE WHEN market IS NULL OR trim(market) = '' THEN 'market' END,
      CASE WHEN expense_type IS NULL OR trim(expense_type) = '' THEN 'expense_type' END], lambda x: x IS NOT NULL), ',') AS missing
  FROM mapping_requests)
