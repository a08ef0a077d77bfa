-- First applying overwrite rule (1 PREV/FX, 2 Payment, 3 keyword) and rule-4 readiness per line.
{group_settings}
, params AS (
  SELECT market,
         arg_max_null(value, seq) FILTER (WHERE parameter = 'OW_RL_FM_PROFIT_CENTRE') AS pc,
         arg_max_null(value, seq) FILTER (WHERE parameter = 'OW_RL_FM_OPER_UNIT') AS unit,
         arg_max_null(value, seq) FILTER (WHERE parameter = 'OW_RL_FM_SEGMENT') AS seg,
         arg_max_null(value, seq) FILTER (WHERE parameter = 'OW_RL_FM_TEXT_CHATFIELD_COL') AS kw3,
         arg_max_null(value, seq) FILTER (WHERE parameter = 'OW_OUTPUT_FM_TEXT_CHATFIELD_COL') AS out3,
         arg_max_null(value, seq) FILTER (WHERE parameter = 'OW_RL_FM_TEXT_CHATFIELD_COL_CND_TH_AMT') AS kw4
  FROM run_config
  WHERE process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY') OR process_type IS NULL
  GROUP BY market
), r AS (
  SELECT g.line_id, g.market, p.out3,
         coalesce(g.gltb_source = 'PREV' AND substr(g.gl_account, 5, 1) IN ('1', '2'), false) AS r1,
         coalesce(regexp_full_match(replace(substr(g.gl_account, 5), '.0', ''), '[0-9]+')
           AND substr(replace(substr(g.gl_account, 5), '.0', ''), 1, 1) IN ('1', '2')
           AND regexp_full_match(regexp_replace(g.profit_center, '^\s+|\s+$', '', 'g'), '[0-9]+')
           AND coalesce(nullif(ltrim(regexp_replace(g.profit_center, '^\s+|\s+$', '', 'g'), '0'), ''), '0') = p.pc
           AND replace(substr(g.operating_location, 6), '.0', '') = p.unit
           AND replace(substr(g.segment, 7), '.0', '') = p.seg, false) AS r2,
         coalesce(len(list_filter(list_filter(list_transform(string_split(p.kw3, ','), lambda x: lower(trim(x))), lambda x: x <> ''),
                                  lambda k: contains(lower(g.journal_text), k))) > 0, false) AS r3,
         coalesce(g.t_complete AND abs(g.t_sum) < CASE WHEN g.t_amount IS NULL THEN 50000
                                                       ELSE TRY_CAST(trim(g.t_amount) AS DECIMAL(38,6)) END
                  AND len(list_filter(list_filter(list_transform(string_split(p.kw4, ','), lambda x: lower(trim(x))), lambda x: x <> ''),
                                      lambda k: contains(lower(g.journal_text), k))) > 0, false) AS rule4_ready
  FROM grouped g LEFT JOIN params p ON p.market = g.market
)
SELECT line_id, market,
       CAST(CASE WHEN r1 THEN 1 WHEN r2 THEN 2 WHEN r3 THEN 3 END AS INTEGER) AS rule,
       CASE WHEN r1 THEN 'FX' WHEN r2 THEN 'Payment' WHEN r3 THEN out3 END AS prediction,
       rule4_ready
FROM r
