-- 'Yes' when the absolute group total is strictly below the market's limit (50000 when unset).
{group_settings}
SELECT line_id, market,
       CASE WHEN t_complete AND abs(t_sum) < CASE WHEN t_amount IS NULL THEN 50000
                                                 ELSE TRY_CAST(trim(t_amount) AS DECIMAL(38,6)) END
            THEN 'Yes' ELSE 'No' END AS threshold
FROM grouped
