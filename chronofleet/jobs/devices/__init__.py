"""Jobs that analyze device status and correlate it with device actions."""
