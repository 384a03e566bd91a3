SELECT * EXCLUDE (route, error) FROM ${checked_alerts} WHERE error IS NULL
