SELECT actionid, userid, deviceid, event_name, rowtime,
       row_number() OVER (ORDER BY rowtime DESC, actionid, userid, deviceid, event_name) AS rownum
FROM actions
WHERE rowtime IS NOT NULL
QUALIFY rownum <= 2
