SELECT subscription_id, s.client_id, topic_filter, reason,
       count(DISTINCT topic) AS topics,
       count(message_id) AS messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM checked_subscriptions s
LEFT JOIN routed_messages USING (subscription_id)
GROUP BY ALL
