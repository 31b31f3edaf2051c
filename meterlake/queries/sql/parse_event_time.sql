SELECT kind, prompt_id, ts, event_ts, event_ts::DATE AS event_day FROM {{timed_events}}
