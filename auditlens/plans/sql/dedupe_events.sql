SELECT DISTINCT * FROM historical_events
