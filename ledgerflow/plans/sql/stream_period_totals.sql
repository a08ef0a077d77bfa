-- Totals per market and period, each line id counted once.
{amount}
SELECT market, mtd_period, count(*) AS n_lines, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       count(*) FILTER (WHERE amount IS NULL) AS n_null_amount
FROM lines GROUP BY market, mtd_period
