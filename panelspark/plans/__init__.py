"""End-to-end jobs composed from the operators. They take DataFrames and output folders."""
