SELECT *, n_shared / n_either AS similarity FROM ${similar_funds} WHERE fund_a < fund_b
