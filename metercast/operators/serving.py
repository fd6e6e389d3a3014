"""Serving forecast requests.

Requests are first deduplicated into queries keyed by (property, origin). A property has at most
one query per hour regardless of request volume, so the windows used to look up history, outlook
and model are bounded by the time range. Each forecast is computed once and joined back to its
requests.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    inline,
    least,
    lit,
    max_by,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from metercast.functions import clock, payloads
from metercast.functions.model import (
    Holidays,
    calendar_terms,
    detail_terms,
    interpolate,
    lag_terms,
)
from metercast.functions.numbers import floor_non_positive, aggregate_per_slot, total
from metercast.operators.days import (
    concat_adjacent_days,
    slice_hours,
    with_day_and_slot,
)
from metercast.operators.joins import join_as_of_origin
from metercast.operators.outlooks import with_outlook
from metercast.session import spread
from metercast.settings import HORIZON, N_LAGS

QUERY_KEY = ["property_id", "origin"]
TERMS = ("trend", "yearly", "weekly", "daily", "holiday", "weather", "lags")

_MODEL_KEY = ["property_id", "run_id"]


class ServingTables(NamedTuple):
    """Input tables for serving forecasts.

    Attributes:
        days: Hourly actuals packed into one row per property and day.
        outlooks: All issued temperature outlooks.
        models: All published forecast models, with their weights.
        holidays: Public holidays, as days since the Unix epoch.
    """

    days: DataFrame
    outlooks: DataFrame
    models: DataFrame
    holidays: Holidays


def parse(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse ``from_date`` and the hourly ``origin``; null if malformed."""
    return (
        requests.select(
            "request_id",
            "property_id",
            "received_at",
            payloads.from_date("payload").alias("from_date"),
        )
        .dropDuplicates(["request_id"])
        .withColumn("origin", clock.floor_time("from_date", clock.HOUR))
    )


def distinct_queries(parsed_requests: DataFrame) -> DataFrame:
    """Return the distinct non-null (property, origin) pairs in the parsed requests."""
    return parsed_requests.select(*QUERY_KEY).dropna().distinct()


def with_history(origins: DataFrame, days: DataFrame) -> DataFrame:
    """Add the 24 ``lags`` (null in gaps) and the minimum actual (``lowest``) as of each origin."""
    prior_days_window = (
        Window.partitionBy("property_id")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    lags = slice_hours("two_days", col("slot") + 24 - (N_LAGS - 1), N_LAGS)
    return (
        with_day_and_slot(origins, "origin")
        .unionByName(days.select("property_id", "day", "y"), allowMissingColumns=True)
        .withColumns(
            {
                "two_days": concat_adjacent_days("y", ["property_id"], -1, 0),
                "lowest": F.min(array_min("y")).over(prior_days_window),
            }
        )
        .where(col("origin").isNotNull())
        .select(
            *origins.columns,
            lags.alias("lags"),
            least("lowest", array_min(lags)).alias("lowest"),
        )
    )


def with_live_model(origins: DataFrame, models: DataFrame) -> DataFrame:
    """Join the latest model as of each origin, and add the ``age_hours`` of its training data."""
    order_cols = ["published_at", "model_version", "run_id"]
    joined = join_as_of_origin(origins, models, order_cols, carry=["trained_until"])
    return joined.withColumn(
        "age_hours", clock.hours_between("trained_until", "origin")
    )


def check_inputs(origins: DataFrame, days: DataFrame, outlooks: DataFrame) -> DataFrame:
    """Add history and outlook to each query, and validate their coverage."""
    return with_status(with_history(with_outlook(origins, outlooks), days))


def with_status(inputs: DataFrame) -> DataFrame:
    """Add coverage counts for each query's ``lags`` and ``temps``, and derive its ``status``."""
    observed_idx = transform("lags", lambda value, i: when(value.isNotNull(), i))
    counts = {
        "n_observed": size(array_compact("lags")),
        "span_hours": coalesce(
            array_max(observed_idx) - array_min(observed_idx) + 1, lit(0)
        ),
        "n_outlook": size(array_compact("temps")),
    }
    status = (
        when(col("span_hours") < N_LAGS, "no_history")
        .when(col("n_outlook") < HORIZON, "no_regressor")
        .otherwise("ok")
    )
    return inputs.withColumns(counts).withColumn("status", status)


def join_to_requests(parsed_requests: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join query results to requests, marking unmatched requests as ``bad_request``."""
    return parsed_requests.join(results, QUERY_KEY, "left").withColumn(
        "status", coalesce("status", lit("bad_request"))
    )


def gather_inputs(origins: DataFrame, tables: ServingTables) -> DataFrame:
    """Add the outlook, live model, final ``status`` and gap-filled ``lags`` to each query."""
    queries = with_live_model(origins, tables.models)
    return finalize_inputs(check_inputs(queries, tables.days, tables.outlooks))


def finalize_inputs(validated_inputs: DataFrame) -> DataFrame:
    """For ``ok`` queries, interpolate missing ``lags`` and flag a missing model as ``no_model``."""
    is_valid = col("status") == "ok"
    status = when(is_valid & col("run_id").isNull(), "no_model").otherwise(
        col("status")
    )
    filled_lags = when(
        is_valid & (col("n_observed") < N_LAGS), interpolate(col("lags"))
    )
    return validated_inputs.withColumns(
        {"status": status, "lags": coalesce(filled_lags, "lags")}
    )


def with_weights(inputs: DataFrame, models: DataFrame) -> DataFrame:
    """Join model weights to the queries with status ``ok``."""
    is_valid = col("status") == "ok"
    model_cols = {
        name: when(is_valid, col(name)) for name in ("run_id", "model_version")
    }
    weights = models.drop("model_version", "published_at", "trained_until")
    return spread(inputs.withColumns(model_cols), _MODEL_KEY).join(
        weights, _MODEL_KEY, "left"
    )


def components(inputs: DataFrame, keys: Sequence[str], holidays: Holidays) -> DataFrame:
    """Compute the seven forecast components and their ``unfloored`` sum for each step.

    A query without weights produces a single row of nulls.
    """
    terms = calendar_terms(holidays) | {"lags": col("lag_term")}
    query_cols = {
        "origin_hour": clock.to_epoch_hour("origin"),
        "lag_terms": lag_terms(),
    }
    if "changepoints" in inputs.columns:
        for name, detail_expr in detail_terms(holidays).items():
            query_cols[f"{name}_details"] = detail_expr
            terms[name] += coalesce(get(f"{name}_details", "index"), lit(0.0))
    return (
        inputs.withColumns(query_cols)
        .select("*", posexplode_outer("lag_terms").alias("index", "lag_term"))
        .selectExpr("*", "index + 1 AS step", "origin_hour + index + 1 AS hour")
        .select(
            *keys,
            "step",
            clock.from_epoch_hour(col("hour")).alias("ds"),
            *(term.alias(name) for name, term in terms.items()),
        )
        .withColumn("unfloored", total(map(col, terms)))
    )


def forecast(
    inputs: DataFrame, models: DataFrame, holidays: Holidays, explained: bool = False
) -> DataFrame:
    """Return each query's ``status`` and, if ``ok``, its 24 ``yhat`` values and model version.

    If ``explained`` is true, also add a ``terms`` column with the ``TERMS`` of each step.
    """
    keys = [*_MODEL_KEY, "origin", "status", "model_version"]
    agg_exprs = {
        "yhat": aggregate_per_slot("max(if(step - 1 = {slot}, yhat, null))", HORIZON)
    }
    if explained:
        agg_exprs["terms"] = sort_array(collect_list(struct("step", *TERMS)))
    return (
        components(with_weights(inputs, models), [*keys, "lowest"], holidays)
        .withColumn("yhat", floor_non_positive("unfloored", col("lowest")))
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: when(col("status") == "ok", col(name)) for name in agg_exprs}
        )
    )


def answer(
    origins: DataFrame, tables: ServingTables, explained: bool = False
) -> DataFrame:
    """Prepare the inputs for each query and compute its forecast."""
    return forecast(
        gather_inputs(origins, tables), tables.models, tables.holidays, explained
    )


def explode_steps(df: DataFrame, array_col: str = "yhat") -> DataFrame:
    """Explode an array into rows with ``step`` and ``ds``. A null or empty array yields step 0."""
    other_cols = [column for column in df.columns if column != array_col]
    step = col("index") + 1
    return df.select(
        *other_cols, posexplode_outer(array_col).alias("index", array_col)
    ).select(
        *other_cols,
        coalesce(step, lit(0)).alias("step"),
        clock.add_hours("origin", step).alias("ds"),
        array_col,
    )


def lookback_rows(origins: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return each query's 24-hour lookback as hourly rows, from its first to its last reading."""
    window = Window.partitionBy(*QUERY_KEY)
    lag = col("hours_back")
    reading_lag = when(col("n_rows").isNotNull(), lag)
    return (
        origins.withColumn("hours_back", explode(sequence(lit(0), lit(N_LAGS - 1))))
        .withColumn("ds", clock.add_hours("origin", -lag))
        .join(hourly, ["property_id", "ds"], "left")
        .withColumn(
            "inside",
            lag.between(
                F.min(reading_lag).over(window), F.max(reading_lag).over(window)
            ),
        )
        .where("inside")
        .drop("inside", "n_rows")
    )


def with_reply(forecasts: DataFrame) -> DataFrame:
    """Add a JSON ``reply`` containing the ``yhat`` values for the hours after ``origin``."""
    points = transform(
        "yhat",
        lambda y, i: struct(
            clock.add_hours("origin", i + 1).alias("ds"), y.alias("yhat")
        ),
    )
    return forecasts.withColumn("reply", payloads.reply(points))


def logged_replies(forecast_log: DataFrame) -> DataFrame:
    """Build the JSON ``reply`` for each logged forecast, using the latest record per hour."""
    return (
        forecast_log.groupBy(*QUERY_KEY, "ds")
        .agg(max_by("yhat", "seq").alias("yhat"))
        .groupBy(*QUERY_KEY)
        .agg(sort_array(collect_list(struct("ds", "yhat"))).alias("points"))
        .select(
            *QUERY_KEY,
            size("points").alias("n_points"),
            payloads.reply("points").alias("reply"),
        )
    )


def explode_replies(replies: DataFrame) -> DataFrame:
    """Explode each JSON ``reply`` into one row per point, matching timestamps to values by key."""
    other_cols = [column for column in replies.columns if column != "reply"]
    return (
        replies.select(
            *other_cols, inline(array(from_json("reply", payloads.RESPONSE_SCHEMA)))
        )
        .select(*other_cols, "yhat", explode("ds").alias("key", "time"))
        .select(
            *other_cols,
            col("key").try_cast("int").alias("idx"),
            col("time").try_cast("timestamp_ntz").alias("ds"),
            try_element_at("yhat", col("key")).alias("yhat"),
        )
    )
