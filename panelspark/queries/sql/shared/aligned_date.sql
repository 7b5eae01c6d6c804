if(grain = 'stock_series', last_day(obs_date), ${quarter_end})
