SELECT DISTINCT actionid, userid, deviceid, event_name, rowtime FROM history_actions
