"""Per-model linear regression for base latency and milliseconds per input and output token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, when

from meterlake.functions.metering import SUCCESS_STATUS

MIN_RESPONSES = 30
# Token counts are treated as collinear when 1 - correlation ** 2 is at or below this threshold.
# Smaller values cannot be reliably distinguished from zero with floating-point sums.
COLLINEARITY_THRESHOLD = 1e-12


def fit_latency(responses: DataFrame, min_responses: int = MIN_RESPONSES) -> DataFrame:
    """Fit an OLS regression of latency on both token counts per model, using successful responses.

    All models are fitted in one pass, since the normal equations need only means and covariances.
    Estimates are null if a model has too few responses, or constant or collinear token counts.
    """
    valid_responses = responses.where(
        f"http_status = {SUCCESS_STATUS} AND latency_ms >= 0 AND tokens_in >= 0 AND tokens_out >= 0"
    )
    # i = input tokens, o = output tokens, y = latency. Pairs such as "iy" are covariances.
    moments = (
        valid_responses.selectExpr(
            "model", "tokens_in AS i", "tokens_out AS o", "latency_ms AS y"
        )
        .groupBy("model")
        .agg(
            count("*").alias("responses"),
            expr("min(i) < max(i) AND min(o) < max(o) AS both_vary"),
            *(avg(name).alias(f"mean_{name}") for name in "ioy"),
            *(
                covar_pop(a, b).alias(a + b)
                for a, b in ("ii", "io", "iy", "oo", "oy", "yy")
            ),
        )
    )
    is_full_rank = expr(
        f"both_vary AND ii * oo - io * io > {COLLINEARITY_THRESHOLD} * ii * oo"
    )
    is_solvable = is_full_rank & (col("responses") >= min_responses)
    return (
        moments.withColumn("determinant", when(is_solvable, expr("ii * oo - io * io")))
        .selectExpr(
            "*",
            "(iy * oo - oy * io) / determinant AS slope_in",
            "(oy * ii - iy * io) / determinant AS slope_out",
        )
        .selectExpr(
            "model",
            "responses",
            "mean_y - slope_in * mean_i - slope_out * mean_o AS base_ms",
            "slope_in AS ms_per_token_in",
            "slope_out AS ms_per_token_out",
            "sqrt(abs(yy - slope_in * iy - slope_out * oy)) AS rmse_ms",
        )
    )
