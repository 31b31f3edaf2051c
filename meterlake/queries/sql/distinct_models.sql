SELECT model, (row_number() OVER (ORDER BY model))::INT AS list_position
FROM {{gold_model_daily}}
GROUP BY model
ORDER BY model
