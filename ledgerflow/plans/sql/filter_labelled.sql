-- Training rows with a present, non-blank label allowed in their market.
SELECT * FROM journal_training
WHERE tax_category IS NOT NULL AND trim(tax_category) <> ''
  AND (tax_category IN ('Deductible', 'Non-deductible')
       OR (market IN ('EU2', 'AP3') AND tax_category IN ('1 year', '3 years')))
