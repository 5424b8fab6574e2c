SELECT * EXCLUDE (fields) FROM judged_lines WHERE outcome != 'loaded'
