SELECT subscription_id, message_id, client_id, topic FROM routed_messages
