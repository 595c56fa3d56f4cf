SELECT actionid, userid, deviceid, event_name, rowtime,
       row_number() OVER (
           PARTITION BY deviceid ORDER BY rowtime DESC, actionid, userid, event_name) AS rownum
FROM history_actions
WHERE rowtime IS NOT NULL
QUALIFY rownum <= 2
