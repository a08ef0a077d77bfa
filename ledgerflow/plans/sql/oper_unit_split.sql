-- Group or Country from the unit code at character 6 of the operating location.
WITH l AS (SELECT DISTINCT line_id, operating_location FROM journal_lines),
c AS (SELECT line_id, regexp_replace(substr(operating_location, 6), '^\s+|\s+$', '', 'g') AS code FROM l),
v AS (SELECT line_id, CASE WHEN regexp_full_match(code, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN trunc(TRY_CAST(code AS DOUBLE)) END AS v FROM c)
SELECT line_id, CASE WHEN v IN (784, 786, 789) OR (v >= 800 AND v <> 948 AND NOT isinf(v)) THEN 'Group' ELSE 'Country' END AS split
FROM v
