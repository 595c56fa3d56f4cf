WITH rankings AS (
    SELECT delivery_day, struct_pack(actionid, userid, deviceid, event_name, rowtime) AS holder,
           row_number() OVER (
               PARTITION BY delivery_day
               ORDER BY rowtime DESC, actionid, userid, deviceid, event_name) AS rownum
    FROM (SELECT DISTINCT received_at::DATE AS delivery_day FROM history_actions)
    JOIN history_actions ON received_at::DATE <= delivery_day
    WHERE rowtime IS NOT NULL
    QUALIFY rownum <= 2
), changed AS (
    SELECT *, lag(holder) OVER (PARTITION BY rownum ORDER BY delivery_day) AS former
    FROM rankings
    QUALIFY former IS DISTINCT FROM holder
)
SELECT delivery_day, if(former IS NULL, '+I', '+U') AS op, rownum, holder.* FROM changed
UNION ALL
SELECT delivery_day, '-U', rownum, former.* FROM changed WHERE former IS NOT NULL
