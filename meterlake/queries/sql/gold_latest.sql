SELECT * FROM {{gold_model_daily}} ORDER BY day DESC, model LIMIT 20
