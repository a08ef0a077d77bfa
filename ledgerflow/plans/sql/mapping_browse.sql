-- Mapping rows of market NA1 whose process type is in the list ' AP, EXP' (trimmed).
SELECT seq, account, process_type, market, expense_type, imported FROM account_map
WHERE market = 'NA1' AND process_type IN ('AP', 'EXP')
