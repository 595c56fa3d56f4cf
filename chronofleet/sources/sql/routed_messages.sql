SELECT subscription_id, message_id, client_id, topic, payload
FROM broker_messages
JOIN checked_subscriptions
  ON regexp_full_match(
         '/' || topic,
         array_to_string([
             CASE l WHEN '+' THEN '/[^/]*' WHEN '#' THEN '(/.*)?' ELSE '/' || regexp_escape(l) END
             FOR l IN levels], ''),
         's')
 AND NOT (starts_with(topic, '$') AND levels[1] IN ('+', '#'))
WHERE reason IS NULL
