-- Rows of market AP3, any process type.
SELECT seq, market, process_type, parameter, value FROM run_config WHERE market = 'AP3'
