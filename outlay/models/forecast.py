"""One-quarter-ahead forecasts of office spending using seasonal exponential smoothing.

A single office's series is too short and noisy to estimate seasonality, so seasonal factors and the
smoothing rate are fitted across all offices. Both use an expanding window, so a forecast only sees
data available at its origin quarter. Their tables have one row per quarter, which keeps the
unpartitioned windows and broadcast joins below small.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from outlay.functions.periods import is_quarter, quarter_name, quarter_number
from outlay.operators.spending import totals_by
from outlay.operators.views import payments
from outlay.sources.scratch import materialize

# Candidate per-quarter decay factors. The first is the default until another has a lower error.
_DECAYS = (0.7, 0.85, 0.5, 0.2)


def forecast_offices(ledger: DataFrame, test_quarters: int = 4) -> DataFrame:
    """Forecast office spending for the last `test_quarters` filed quarters and the next quarter.

    Each row has the office's `previous` spending, `actual` spending if known, and the `forecast`.
    """
    origins = materialize(_build_forecast_origins(ledger))
    candidate_forecasts = F.array(*(_smoothed_forecast(decay) for decay in _DECAYS))
    seasonal_df = origins.join(
        F.broadcast(_compute_seasonal_factors(origins)), "origin"
    )
    backtest_df = materialize(
        seasonal_df.withColumn("guesses", candidate_forecasts).drop("history", "season")
    )
    return (
        backtest_df.join(
            F.broadcast(_select_best_decay(backtest_df, test_quarters)), "origin"
        )
        .withColumn("forecast", F.get("guesses", F.col("best")))
        .withColumn("quarter", quarter_name(F.col("origin") + 1))
        .select("office", "quarter", "previous", "actual", "forecast")
    )


def _build_forecast_origins(ledger: DataFrame) -> DataFrame:
    """Return one row per office and quarter, with `history` to date and next quarter's `actual`."""
    df = payments(ledger.filter(is_quarter()), "organization")
    quarterly_totals = totals_by(df, "organization", "quarter")
    office_window = Window.partitionBy("office").orderBy("origin")
    point = F.struct("origin", F.col("previous").cast("double").alias("spent"))
    return quarterly_totals.select(
        F.col("organization").alias("office"),
        quarter_number().alias("origin"),
        F.col("total").alias("previous"),
    ).withColumns(
        {
            "actual": F.max("previous").over(office_window.rangeBetween(1, 1)),
            "history": F.collect_list(point).over(office_window),
        }
    )


def _prior_origins_window() -> WindowSpec:
    """Return a window over earlier origins, whose actuals are known. Expects a row per quarter."""
    return Window.orderBy("origin").rowsBetween(Window.unboundedPreceding, -1)


def _compute_seasonal_factors(origins: DataFrame) -> DataFrame:
    """Compute four seasonal factors per origin by chaining typical quarter-over-quarter growth."""
    both_positive = (F.col("previous") > 0) & (F.col("actual") > 0)
    transitions = origins.groupBy("origin").agg(
        *(
            F.sum(F.when(both_positive, F.sqrt(name))).alias(name)
            for name in ("previous", "actual")
        )
    )

    def compute_log_growth(season: int) -> Column:
        is_target_season = (F.col("origin") + 1) % 4 == season
        previous_sum, actual_sum = (
            F.sum(F.when(is_target_season, F.col(name))).over(_prior_origins_window())
            for name in ("previous", "actual")
        )
        # Summing square roots keeps one very large payment from dominating a seasonal factor.
        return F.coalesce(2 * F.log(actual_sum / previous_sum), F.lit(0.0))

    growth_rates = [F.col("growth")[season] for season in range(4)]
    drift = sum(growth_rates) / 4
    factors = (
        F.exp(level) for level in accumulate(rate - drift for rate in growth_rates)
    )
    transitions = transitions.withColumn(
        "growth", F.array(*map(compute_log_growth, range(4)))
    )
    return transitions.select("origin", F.array(*factors).alias("season"))


def _smoothed_forecast(decay: float) -> Column:
    def get_seasonal_factor(quarter: Column) -> Column:
        return F.get("season", quarter % 4)

    def weighted_sum(value_fn: Callable[[Column], Column | int]) -> Column:
        def add(acc: Column, point: Column) -> Column:
            return acc + F.pow(decay, F.col("origin") - point["origin"]) * value_fn(
                point
            )

        return F.aggregate("history", F.lit(0.0), add)

    level = weighted_sum(
        lambda point: point["spent"] / get_seasonal_factor(point["origin"])
    )
    return (
        level / weighted_sum(lambda point: 1) * get_seasonal_factor(F.col("origin") + 1)
    )


def _select_best_decay(backtest_df: DataFrame, test_quarters: int) -> DataFrame:
    """For each requested origin, select the decay with the lowest absolute error to date."""
    error_columns = [f"error_{i}" for i in range(len(_DECAYS))]
    abs_errors = (
        F.abs(F.col("guesses")[i] - F.col("actual")) for i in range(len(_DECAYS))
    )
    cumulative_errors = F.array(
        *(
            F.coalesce(F.sum(c).over(_prior_origins_window()), F.lit(0.0))
            for c in error_columns
        )
    )
    latest_first = Window.orderBy(F.desc("origin"))
    next_origin = F.coalesce(F.lag("origin").over(latest_first), F.col("origin") + 1)
    is_recent = F.row_number().over(latest_first) <= test_quarters + 1
    return (
        backtest_df.groupBy("origin")
        .agg(
            *(
                F.sum(error).alias(name)
                for error, name in zip(abs_errors, error_columns)
            )
        )
        .withColumns(
            {
                "record": cumulative_errors,
                "wanted": is_recent & (next_origin == F.col("origin") + 1),
            }
        )
        .filter("wanted")
        .withColumn(
            "best", F.array_position("record", F.array_min("record")).cast("int") - 1
        )
        .select("origin", "best")
    )
