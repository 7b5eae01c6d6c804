SELECT path, sheet_no, row_no, period_label, ${period_end} AS obs_date FROM holding_rows
