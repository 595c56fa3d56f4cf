SELECT deviceid AS aid, lead(deviceid) OVER in_order AS bid, userid,
       actionid AS a_actionid, lead(actionid) OVER in_order AS b_actionid
FROM actions
WHERE rowtime IS NOT NULL
WINDOW in_order AS (PARTITION BY userid ORDER BY rowtime, actionid, deviceid)
QUALIFY aid = 1 AND bid = 2
