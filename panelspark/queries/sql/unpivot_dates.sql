SELECT * EXCLUDE layout FROM ${dated_values} WHERE layout = 'series'
