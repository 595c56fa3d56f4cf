SELECT *,
       json_keys(object) AS present,
       TRY_CAST(object ->> 'actionid' AS BIGINT) AS actionid,
       TRY_CAST(object ->> 'userid' AS BIGINT) AS userid,
       TRY_CAST(object ->> 'deviceid' AS BIGINT) AS deviceid,
       object ->> 'event_name' AS event_name,
       object ->> 'name' AS name,
       object ->> 'status' AS status,
       TRY_CAST(object ->> 'nameid' AS BIGINT) AS nameid,
       object ->> declared[-1] AS time_text,
       CASE WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?')
                AND NOT starts_with(time_text, '0000')
            THEN TRY_CAST(left(time_text, 23) AS TIMESTAMP) END AS rowtime,
       list_bool_or([
           (object ->> field) IS NOT NULL AND (
               NOT regexp_full_match(object ->> field, '[+-]?[0-9]+')
               OR TRY_CAST(object ->> field AS BIGINT) IS NULL)
           FOR field IN declared IF ends_with(field, 'id')
       ]) AS has_bad_id,
       list_sort([field FOR field IN declared IF NOT list_contains(present, field)]) AS absent,
       CASE WHEN object IS NULL THEN 'malformed'
            WHEN len(absent) > 0 THEN 'missing_field'
            WHEN has_bad_id OR (source = 'users' AND time_text IS NOT NULL AND rowtime IS NULL)
            THEN 'bad_value' END AS reason
FROM file_objects
