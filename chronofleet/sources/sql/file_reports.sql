SELECT file_name, line_no, deviceid, name, status, rowtime
FROM checked_lines
WHERE source = 'status' AND reason IS NULL
