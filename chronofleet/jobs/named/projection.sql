SELECT event_name FROM actions
