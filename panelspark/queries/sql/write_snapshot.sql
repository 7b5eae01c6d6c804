SELECT * FROM ${snapshot_sizes} WHERE is_newest
