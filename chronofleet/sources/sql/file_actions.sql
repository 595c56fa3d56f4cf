SELECT file_name, line_no, actionid, userid, deviceid, event_name, rowtime
FROM checked_lines
WHERE source = 'actions' AND reason IS NULL
