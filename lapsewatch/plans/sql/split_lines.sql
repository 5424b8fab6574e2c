-- The data lines with the texts of their fields; null if a line cannot be split.
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
         CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END
         FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM export_lines
WHERE line_no > 1
