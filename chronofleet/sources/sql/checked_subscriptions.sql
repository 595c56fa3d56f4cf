SELECT *,
       string_split(topic_filter, '/') AS levels,
       CASE WHEN server_url IS NULL THEN 'missing_server_url'
            WHEN client_id IS NULL THEN 'missing_client_id'
            WHEN topic_filter IS NULL THEN 'missing_topic_filter'
            WHEN topic_filter = '' THEN 'empty_filter'
            WHEN list_bool_or([length(l) > 1 AND regexp_matches(l, '[+#]') FOR l IN levels])
            THEN 'wildcard_shares_level'
            WHEN list_position(levels, '#') < len(levels) THEN 'levels_after_wildcard'
       END AS reason
FROM topic_subscriptions
