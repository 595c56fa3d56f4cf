SELECT *, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END AS object
FROM (
    SELECT 'actions' AS source, *,
           ['actionid', 'userid', 'deviceid', 'event_name', 'event_time'] AS declared
    FROM action_lines
    UNION ALL
    SELECT 'status', *, ['deviceid', 'name', 'status', 'event_time'] FROM status_lines
    UNION ALL
    SELECT 'users', *, ['nameid', 'name', 'timeValue'] FROM user_lines
)
WHERE NOT regexp_full_match(line_text, '[ \t\r\n]*')
