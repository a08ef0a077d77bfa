-- Status of each required parameter per configured market.
WITH resolved AS (
  SELECT market, parameter, arg_max_null(value, seq) AS value FROM run_config
  WHERE process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY') OR process_type IS NULL
  GROUP BY market, parameter
), req(parameter) AS (VALUES ('OW_RL_FM_PROFIT_CENTRE'), ('OW_RL_FM_OPER_UNIT'), ('OW_RL_FM_SEGMENT'),
  ('OW_RL_FM_TEXT_CHATFIELD_COL'), ('OW_OUTPUT_FM_TEXT_CHATFIELD_COL'), ('OW_RL_FM_TEXT_CHATFIELD_COL_CND_TH_AMT'),
  ('OW_OUTPUT_FM_TEXT_CHATFIELD_COL_CND_TH_AMT'), ('THRESHOLD_GROUPBY'), ('THRESHOLD_SUMBY'), ('THRESHOLD_AMOUNT'),
  ('NET_OFF_GROUPBY'), ('AMOUNT_COL')),
grid AS (SELECT m.market, r.parameter FROM (SELECT DISTINCT market FROM run_config) m, req r)
SELECT g.market, g.parameter,
  CASE WHEN r.value IS NULL THEN 'missing'
       WHEN g.parameter = 'THRESHOLD_AMOUNT'
            AND NOT regexp_full_match(regexp_replace(r.value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'invalid'
       WHEN g.parameter IN ('THRESHOLD_GROUPBY', 'THRESHOLD_SUMBY', 'NET_OFF_GROUPBY', 'AMOUNT_COL')
            AND len(list_filter(string_split(r.value, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') NOT IN
                  ('GLAccount', 'OperatingLocation', 'ProfitCenter', 'TEXT(S4Journal)', 'Amount(Base)'))) > 0 THEN 'invalid'
       WHEN g.parameter IN ('OW_RL_FM_TEXT_CHATFIELD_COL', 'OW_RL_FM_TEXT_CHATFIELD_COL_CND_TH_AMT')
            AND len(list_filter(string_split(r.value, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')) = 0 THEN 'empty'
       ELSE 'ok' END AS status
FROM grid g LEFT JOIN resolved r ON r.market = g.market AND r.parameter = g.parameter
