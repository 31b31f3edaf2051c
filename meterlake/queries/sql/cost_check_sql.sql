SELECT day, model, total_cost_usd AS cost FROM {{gold_model_daily}} ORDER BY day, model
