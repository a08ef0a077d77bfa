-- Lines extracted more than 30 days after their period closed, per market and period.
WITH l AS (
  SELECT DISTINCT line_id, market, mtd_period, extracted_at FROM journal_lines
), d AS (
  SELECT *, epoch_us(extracted_at) - epoch_us(make_timestamp(
           CAST(substr(mtd_period, 1, 4) AS INTEGER), CAST(substr(mtd_period, 5, 3) AS INTEGER), 1, 0, 0, 0)
           + INTERVAL 1 MONTH) AS delay_us
  FROM l
)
SELECT market, mtd_period, count(*) AS n_late, max(delay_us) / 86400000000.0 AS max_delay_days
FROM d WHERE delay_us > 30 * 86400000000 GROUP BY market, mtd_period
