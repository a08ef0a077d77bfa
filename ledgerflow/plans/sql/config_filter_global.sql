-- Rows of market EU2 for process types AP and EXP, global rows included.
SELECT seq, market, process_type, parameter, value FROM run_config
WHERE market = 'EU2' AND (process_type IN ('AP', 'EXP') OR process_type IS NULL)
