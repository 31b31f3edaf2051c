WITH hourly AS (
    SELECT date_trunc('hour', coalesce(response_ts, prompt_ts)) AS hour_start, model,
        count(*) AS requests, count(*) FILTER (http_status IS DISTINCT FROM 200) AS errors
    FROM {{silver_sessions}}
    GROUP BY ALL
), history AS (
    SELECT h.*, b.requests AS weight, 20 * b.errors / b.requests AS burn,
        date_diff('hour', b.hour_start, h.hour_start) AS age,
        date_trunc('month', b.hour_start) = date_trunc('month', h.hour_start) AS same_month
    FROM hourly h JOIN hourly b ON b.model = h.model AND b.hour_start <= h.hour_start
)
SELECT hour_start, model, requests, errors,
    weighted_avg(burn, if(age < 1, weight, 0)) AS burn_1h,
    weighted_avg(burn, if(age < 6, weight, 0)) AS burn_6h,
    weighted_avg(burn, if(age < 72, weight, 0)) AS burn_3d,
    weighted_avg(burn, if(same_month, weight, 0)) AS burn_month
FROM history
GROUP BY hour_start, model, requests, errors
