SELECT * FROM ${merged_sheets}
