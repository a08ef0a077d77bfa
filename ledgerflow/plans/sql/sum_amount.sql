-- Lines, total parsed amount and unparsable amounts per market.
{amount}
SELECT market, count(*) AS n_lines, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       count(*) FILTER (WHERE amount IS NULL) AS n_null_amount
FROM lines GROUP BY market
