SELECT * FROM {{timed_events}} WHERE kind = 'prompts' AND event_ts IS NOT NULL
