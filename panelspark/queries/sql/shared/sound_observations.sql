SELECT * FROM ${sheet_values} WHERE path IN (SELECT path FROM ${verdicts} WHERE sound)
