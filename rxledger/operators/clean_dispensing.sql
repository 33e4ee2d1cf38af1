SELECT * FROM clean_dispensing_events
