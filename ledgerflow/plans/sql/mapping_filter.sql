-- Mapping rows of market NA1 with process type AP or GL.
SELECT seq, account, process_type, market, expense_type, imported FROM account_map
WHERE market = 'NA1' AND process_type IN ('AP', 'GL')
