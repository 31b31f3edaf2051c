WITH prompts AS {{readable_prompts}}, responses AS {{readable_responses}}
SELECT * FROM {{paired_events}}
