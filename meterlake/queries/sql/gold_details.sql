SELECT * FROM {{gold_model_daily}}
WHERE model IN ('velmo-2.5', 'velmo-mini', 'isko-0.9')
ORDER BY day, model
