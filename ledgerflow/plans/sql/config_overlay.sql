-- Resolved configuration with the default run-time overrides winning.
WITH resolved AS (
  SELECT market, parameter, arg_max_null(value, seq) AS value
  FROM run_config
  WHERE process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY') OR process_type IS NULL
  GROUP BY market, parameter
), overrides(parameter, value) AS (VALUES ('THRESHOLD_AMOUNT', '40000'), ('OW_RL_FM_SEGMENT', '4093'))
SELECT market, parameter, value, 'config' AS source FROM resolved
WHERE parameter NOT IN (SELECT parameter FROM overrides)
UNION ALL
SELECT m.market, o.parameter, o.value, 'override' AS source
FROM (SELECT DISTINCT market FROM run_config) m, overrides o
