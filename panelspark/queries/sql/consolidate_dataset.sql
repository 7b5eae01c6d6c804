SELECT * FROM ${merged_staged_tables}
