SELECT rowtime::DATE AS action_day, event_name, count(*) AS actions,
       count(*) FILTER (NOT EXISTS (FROM file_users u WHERE u.nameid = a.userid))
           AS unknown_user_actions,
       count(*) FILTER (NOT EXISTS (FROM file_reports r WHERE r.deviceid = a.deviceid))
           AS unknown_device_actions
FROM file_actions a
GROUP BY action_day, event_name
