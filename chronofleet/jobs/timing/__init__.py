"""Jobs that analyze event-time quality, watermarks and late records."""
