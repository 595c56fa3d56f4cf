SELECT actionid, userid, deviceid, event_name, rowtime, origin
FROM (
    SELECT *, 'history' AS origin, 1 AS precedence FROM history_actions
    UNION ALL BY NAME
    SELECT *, 'file' AS origin, 2 AS precedence FROM file_actions
    UNION ALL BY NAME
    SELECT *, 'broker' AS origin, 3 AS precedence FROM live_actions
)
WHERE actionid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY actionid ORDER BY precedence, rowtime, userid, deviceid, event_name) = 1
