WITH sessions AS {{silver_sessions}}
SELECT * FROM {{daily_figures}} ORDER BY day, model
