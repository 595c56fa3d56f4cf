SELECT actionid, userid, deviceid, rowtime AS action_time, rowtime + INTERVAL 2 MINUTE AS deadline
FROM history_actions a
WHERE event_name = 'openLink' AND deviceid IS NOT NULL AND rowtime IS NOT NULL
  AND NOT EXISTS (
      SELECT 1
      FROM history_reports r
      WHERE r.deviceid = a.deviceid AND r.status = 'online'
        AND r.rowtime BETWEEN a.rowtime AND a.rowtime + INTERVAL 2 MINUTE)
