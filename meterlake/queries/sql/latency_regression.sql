-- Two simple regressions in a row: tokens_in is taken out of the other two columns first.
WITH usable AS (
    SELECT model, tokens_in AS i, tokens_out AS o, latency_ms AS y FROM bronze_responses
    WHERE http_status = 200 AND least(latency_ms, tokens_in, tokens_out) >= 0
), first_step AS (
    SELECT model, regr_slope(o, i) AS o_on_i, regr_slope(y, i) AS y_on_i
    FROM usable
    GROUP BY model
    HAVING count(*) >= 30 AND min(i) < max(i) AND min(o) < max(o) AND regr_r2(o, i) < 1 - 1e-12
), slopes AS (
    SELECT model, regr_slope(y - y_on_i * i, o - o_on_i * i) AS slope_out,
        y_on_i - slope_out * o_on_i AS slope_in
    FROM usable JOIN first_step USING (model)
    GROUP BY model, o_on_i, y_on_i
)
SELECT model, count(*) AS responses, avg(y - slope_in * i - slope_out * o) AS base_ms,
    slope_in AS ms_per_token_in, slope_out AS ms_per_token_out,
    stddev_pop(y - slope_in * i - slope_out * o) AS rmse_ms
FROM usable LEFT JOIN slopes USING (model)
GROUP BY model, slope_in, slope_out
