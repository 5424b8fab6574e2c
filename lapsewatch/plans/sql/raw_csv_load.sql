SELECT target_table, outcome, count(*) AS line_count FROM judged_lines GROUP BY ALL
