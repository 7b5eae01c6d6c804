-- The indicator and date that the column `heading` names, or null if it is invalid.
[
    CASE WHEN len([d FOR d IN parts.dates
                   IF length(d) > 10 OR d LIKE '0000%' OR try_cast(d AS DATE) IS NULL]) = 0
        THEN {
            'indicator': coalesce(array_to_string(parts.words, ' '), ''),
            'obs_date': try_cast(parts.dates[-1] AS DATE)
        }
    END
    FOR parts IN [
        {
            'words': [t FOR t IN tokens
                      IF t <> '' AND NOT regexp_matches(t, '^\[.[^\]]*\]\d{4}-\d\d-\d\d')],
            'dates': [regexp_replace(t, '^\[.[^\]]*\]', '') FOR t IN tokens
                      IF regexp_matches(t, '^\[.[^\]]*\]\d{4}-\d\d-\d\d')]
        }
        FOR tokens IN [regexp_split_to_array(heading, '_x000D_|[\pZ\x{09}-\x{0D}\x{85}]')]
    ]
][1]
