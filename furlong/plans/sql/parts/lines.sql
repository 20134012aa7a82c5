-- One row per distinct positional card line with its fields as a 1-based list, quotes removed.
SELECT DISTINCT source_file, line_number,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                      lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
FROM card_lines
