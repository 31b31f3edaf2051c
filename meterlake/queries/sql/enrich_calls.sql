SELECT prompt_id, prompt_hash, tokens_in, total_cost_usd FROM {{enriched_calls}}
