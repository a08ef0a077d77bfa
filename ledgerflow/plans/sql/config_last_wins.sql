-- Latest applying configuration row per (market, parameter); all five process types apply.
SELECT market, parameter, arg_max_null(value, seq) AS value, max(seq) AS seq
FROM run_config
WHERE process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY') OR process_type IS NULL
GROUP BY market, parameter
