SELECT * FROM {{timed_events}} WHERE kind = 'responses' AND event_ts IS NOT NULL
