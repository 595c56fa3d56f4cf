SELECT from_deviceid, to_deviceid, count(*) AS handovers, count(DISTINCT userid) AS users
FROM (
    SELECT userid, deviceid AS from_deviceid,
           lead(deviceid) OVER (
               PARTITION BY userid ORDER BY rowtime, actionid, deviceid) AS to_deviceid
    FROM history_actions
    WHERE userid IS NOT NULL AND rowtime IS NOT NULL
)
WHERE from_deviceid <> to_deviceid
GROUP BY from_deviceid, to_deviceid
