SELECT file_name, line_no, nameid, name, rowtime AS time_value
FROM checked_lines
WHERE source = 'users' AND reason IS NULL
