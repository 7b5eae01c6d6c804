-- The two numbers of a rank that the column `cell` holds as text, or null.
CASE WHEN regexp_full_match(cell.text || '/', '( *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) */){2}')
    THEN [try_cast(trim(side) AS DOUBLE) FOR side IN string_split(cell.text, '/')]
END
