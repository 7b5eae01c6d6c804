-- Whether the column `cell` holds a value.
coalesce(
    NOT isnan(cell.num) OR cell.ts IS NOT NULL OR cell.flag IS NOT NULL
    OR cell.text NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ),
    false
)
