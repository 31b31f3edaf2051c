WITH selected AS (
    SELECT day, translate(model, '.-', '__') AS label, total_cost_usd AS cell
    FROM {{gold_model_daily}}
    WHERE model IN ('drenna-large', 'drenna-lite', 'isko-0.9', 'isko-1.0', 'oxqua-code',
        'tarsk1.8-40b', 'velmo-2.5', 'velmo-mini')
)
SELECT * FROM selected PIVOT (max(cell) FOR label IN (
    'drenna_large', 'drenna_lite', 'isko_0_9', 'isko_1_0', 'oxqua_code',
    'tarsk1_8_40b', 'velmo_2_5', 'velmo_mini'
))
ORDER BY day
