SELECT actionid, userid, deviceid, event_name, rowtime FROM actions WHERE userid = 1
