-- One registry row per market with run parameters and keys that have a saved model.
{key_types}
SELECT market, ['expense_type'] AS key_cols, 'journal_text' AS text_column, 'tax_category' AS target_column,
       CASE WHEN market IN ('EU2', 'AP3') THEN ['Deductible', 'Non-deductible', '1 year', '3 years']
            ELSE ['Deductible', 'Non-deductible'] END AS allowed_class,
       'jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec' AS seasonal_words,
       ['ACCR', 'AP', 'EXP', 'GL', 'PAY'] AS process_types,
       coalesce(list_sort(list(key) FILTER (WHERE type IN ('trained', 'single_class'))), []) AS model_keys,
       CAST(count(*) FILTER (WHERE type IN ('trained', 'single_class')) AS INTEGER) AS n_models
FROM key_types GROUP BY market
