WITH RECURSIVE links AS (
    SELECT DISTINCT userid, deviceid FROM device_actions WHERE userid <> 1 AND deviceid > 2
), reach AS (
    SELECT deviceid AS origin, deviceid FROM links
    UNION
    SELECT origin, onward.deviceid
    FROM reach JOIN links USING (deviceid) JOIN links onward USING (userid)
), members AS (
    SELECT 'device' AS member_kind, deviceid AS member_id, min(origin) AS group_id
    FROM reach GROUP BY deviceid
    UNION ALL
    SELECT 'user', userid, min(origin) FROM reach JOIN links USING (deviceid) GROUP BY userid
)
SELECT *,
       count(*) FILTER (member_kind = 'user') OVER (PARTITION BY group_id) AS group_users,
       count(*) FILTER (member_kind = 'device') OVER (PARTITION BY group_id) AS group_devices
FROM members
