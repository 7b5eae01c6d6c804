SELECT * FROM ${snapshot_sizes}
