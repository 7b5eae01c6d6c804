SELECT * FROM ${verdicts}
