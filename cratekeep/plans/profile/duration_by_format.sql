SELECT * EXCLUDE (measure) FROM format_quartiles WHERE measure = 'minutes'
