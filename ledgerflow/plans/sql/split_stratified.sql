-- Train/test assignment of every row of every trained key.
{split}
SELECT market, key, row_id, class AS tax_category, is_test FROM split
