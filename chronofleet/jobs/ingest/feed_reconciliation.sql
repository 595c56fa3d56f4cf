WITH files AS (
    SELECT actionid, count(*) AS copies,
           list_sort(list(DISTINCT (userid, deviceid, event_name, rowtime))) AS contents
    FROM file_actions WHERE actionid IS NOT NULL GROUP BY actionid
), broker AS (
    SELECT actionid, count(*) AS copies,
           list_sort(list(DISTINCT (userid, deviceid, event_name, rowtime))) AS contents
    FROM live_actions WHERE actionid IS NOT NULL GROUP BY actionid
)
SELECT actionid,
       CASE WHEN broker.copies IS NULL THEN 'file_only'
            WHEN files.copies IS NULL THEN 'broker_only'
            ELSE 'differs' END AS verdict,
       coalesce(files.copies, 0) AS file_copies,
       coalesce(broker.copies, 0) AS broker_copies
FROM files FULL JOIN broker USING (actionid)
WHERE files.contents IS DISTINCT FROM broker.contents
