SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       CASE topic
           WHEN 'fleet/actions' THEN ['actionid', 'userid', 'deviceid', 'event_name', 'event_time']
           ELSE ['deviceid', 'name', 'status', 'event_time'] END AS declared,
       -- The pattern takes one UTF-8 sequence, or the longest start of one, in hexadecimal.
       coalesce(try(decode(payload)), array_to_string([
           coalesce(try(decode(unhex(piece))), chr(65533))
           FOR piece IN regexp_extract_all(hex(payload),
               '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
               || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|..')
       ], '')) AS payload_text,
       CASE WHEN try(json_type(payload_text)) = 'OBJECT' THEN payload_text END AS object
FROM broker_messages
WHERE topic IN ('fleet/actions', 'fleet/status')
