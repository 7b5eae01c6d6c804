-- The loader that the column `path` selects, or null.
CASE
    WHEN NOT suffix(path, '.xlsx') OR regexp_matches(path, '(^|/)\.') THEN NULL
    WHEN regexp_matches(path, '(^|/)stock\.(shareholder_ratio|avg_value|static_info)[^/]*$')
      OR regexp_matches(path, '(^|/)stock\.(dynamic|static)_indicators[^/]*$') THEN 'stock_tagged'
    WHEN regexp_matches(path, '(^|/)stock[^/]*$') THEN 'stock_series'
    WHEN regexp_matches(path, '(^|/)funds\.(static_info|dynamic_indicators)[^/]*$')
        THEN 'fund_tagged'
    WHEN regexp_matches(path, '(^|/)funds\.(perf|value)_indicator[^/]*$') THEN 'fund_series'
    WHEN regexp_matches(path, '(^|/)funds\.perf_summary[^/]*$') THEN 'fund_summary'
    WHEN regexp_matches(path, '(^|/)funds\.topn_stocks_detail[^/]*$') THEN 'fund_holdings'
END
