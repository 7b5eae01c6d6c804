SELECT * FROM ${newest_cells}
