-- Keys whose rows have no usable token, or only blank texts.
{tokens}
SELECT market, key, bool_or(len(toks) > 0) AS has_token,
       bool_and(journal_text IS NULL OR regexp_replace(journal_text, '^\s+|\s+$', '', 'g') = '') AS all_raw_blank,
       CASE WHEN NOT bool_or(len(toks) > 0) THEN 'skipped_vocab'
            WHEN bool_and(journal_text IS NULL OR regexp_replace(journal_text, '^\s+|\s+$', '', 'g') = '') THEN 'skipped_empty_text'
            ELSE 'ok' END AS result
FROM keyed GROUP BY market, key
