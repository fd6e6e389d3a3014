"""Per-property forecast model training and historical scoring.

The input is packed by day, so a task receives 365 small rows per year of a property's history
regardless of the number of raw readings. Properties are fitted in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    element_at,
    lit,
    row_number,
    size,
)

from metercast.functions import clock
from metercast.functions.errors import horizon_errors
from metercast.functions.numbers import floor_non_positive
from metercast.operators.arrow_output import arrow_schema, rows_to_tables, to_table
from metercast.operators.bundles import Bundle, group_into_bundles
from metercast.operators.days import pack_readings_by_day
from metercast.operators.ordering import last_n_per_key
from metercast.operators.ridge import (
    MAX_LOOKBACK,
    STEPS,
    Design,
    ExtraTerms,
    Measure,
    Weights,
    build_calendar_features,
)
from metercast.operators.versions import ReadingHistory, reading_versions
from metercast.settings import (
    DAY_START_HOUR,
    FORECAST_FLOOR,
    HORIZON,
    MIN_TRAIN_SIZE,
    N_CHANGEPOINTS,
    N_LAGS,
    TEST_SIZE,
    VALID_SIZE,
)
from metercast.sources.schemas import MODEL_DETAILS, MODEL_WEIGHTS

# Ridge penalties searched during validation, and the default used without validation.
PENALTIES = (2.0, 5.0, 10.0, 25.0, 60.0)
DEFAULT_PENALTY = 10.0

# Number of post-training actuals available to the forecast for each holdout split.
_HOLDOUTS = {"valid": N_LAGS, "test": VALID_SIZE}

FIT_COLUMNS = (
    f"n_train bigint, penalty double, trained_until timestamp_ntz, {MODEL_WEIGHTS}, "
    "train_mae double, train_mape double"
)
CANDIDATE_COLUMNS = f"{FIT_COLUMNS}, candidate int, last_actual timestamp_ntz" + "".join(
    f", {split}_origin timestamp_ntz, {split}_lags array<double>, {split}_temps array<double>, "
    f"{split}_y array<double>, {split}_yhat array<double>"
    for split in _HOLDOUTS
)

# Ridge penalties on slope changes and on each holiday's deviation from the shared holiday weight.
_CHANGEPOINT_PENALTY = 1.0
_HOLIDAY_PENALTY = 0.5


def _summarise_fits(
    design: Design, fits: Sequence[Weights], penalties: Sequence[float]
) -> dict:
    """Return the ``FIT_COLUMNS`` for one fit per penalty, as per-fit lists or shared scalars."""
    y = design.y
    errors = design.daily_errors(fits, DAY_START_HOUR)
    models = [fit.to_model(y.hours[-1] - y.hours[0]) for fit in fits]
    return {
        "n_train": [len(y.hours)] * len(fits),
        "penalty": list(penalties),
        "trained_until": y.hours[-1] * clock.HOUR,
        **{name: [model[name] for model in models] for name in models[0]},
        "train_mae": list(errors.mean(axis=1)),
        "train_mape": list(100 * (errors / y.values).mean(axis=1)),
    }


def _fit_series_candidates(
    y: Measure,
    temp: Measure,
    holidays: Sequence[int],
    design: Callable = Design,
    only_best: bool = False,
) -> dict:
    """Fit candidate models for one series and return their ``CANDIDATE_COLUMNS``.

    Training errors need a pass over the history, so they are computed only for returned candidates.
    """
    n_train = max(len(y.hours) - VALID_SIZE - TEST_SIZE, 0)
    if n_train < MIN_TRAIN_SIZE:
        return {"n_train": [n_train]}
    train_design = design(y.until(y.hours[n_train - 1]), temp, holidays)
    fits = train_design.fit(PENALTIES)
    columns = {"candidate": list(range(1, len(fits) + 1)), "penalty": list(PENALTIES)}
    for split, n_observed in _HOLDOUTS.items():
        origin = y.hours[n_train + n_observed - 1]
        lags, temps = y.lags(origin), temp.filled(origin + STEPS)
        calendar = build_calendar_features(origin + STEPS, temps, y.hours[0], holidays)
        columns |= {
            f"{split}_origin": origin * clock.HOUR,
            f"{split}_lags": [lags] * len(fits),
            f"{split}_temps": [temps] * len(fits),
            f"{split}_y": [y.exact(origin + STEPS)] * len(fits),
            f"{split}_yhat": [fit.forecast(calendar, lags) for fit in fits],
        }
    if only_best:
        errors = np.abs(np.subtract(columns["valid_y"], columns["valid_yhat"]))
        best_idx = np.nansum(errors, axis=1).argmin()
        columns = {
            name: [v[best_idx]] if isinstance(v, list) else v
            for name, v in columns.items()
        }
        fits = [fits[best_idx]]
    columns |= _summarise_fits(train_design, fits, columns["penalty"])
    return columns | {"last_actual": y.hours[-1] * clock.HOUR}


def best_candidate(
    y: Measure, temp: Measure, holidays: Sequence[int], design: Callable = Design
) -> dict:
    """Return the ``CANDIDATE_COLUMNS`` of the candidate that :func:`mark_chosen` would select."""
    return _fit_series_candidates(y, temp, holidays, design, only_best=True)


class Retrainer:
    """Retrains one property incrementally at successive cutoffs, reusing the previous design."""

    def __init__(self, versions: pa.Table, holidays: Sequence[int]):
        self.history = ReadingHistory(versions)
        self._holidays = holidays
        self._last = None

    def train(self, cutoff: int) -> dict:
        """Return the :func:`best_candidate` for the readings that had arrived by ``cutoff``."""
        return best_candidate(
            *self.history.as_of(cutoff), self._holidays, self._next_design
        )

    def _next_design(self, *args) -> Design:
        self._last = Design(*args, earlier=self._last)
        return self._last


def _apply_per_series(
    days: DataFrame,
    keys: Sequence[str],
    result_ddl: str,
    func: Callable[[Measure, Measure], dict],
) -> DataFrame:
    """Apply ``func`` to the consumption and temperature of each series with at least one actual."""
    ddl = f"{days.select(*keys).schema.toNullable().toDDL()}, {result_ddl}"
    schema = arrow_schema(ddl)

    def process_series(series: pa.Table) -> pa.Table:
        y = Measure.from_days(series, "y")
        if not len(y.hours):
            return schema.empty_table()
        result = func(y, Measure.from_days(series, "temp"))
        result |= {key: series[key].to_numpy()[0] for key in keys}
        return to_table(schema, len(result["n_train"]), result)

    return days.groupBy(*keys).applyInArrow(process_series, ddl)


def fit_whole_history(
    days: DataFrame,
    holidays: Mapping[str, Sequence[int]],
    penalty: float = DEFAULT_PENALTY,
    n_changepoints: int = N_CHANGEPOINTS,
) -> DataFrame:
    """Fit one model per property on all of its actuals and report its training errors.

    The trend is piecewise linear between ``changepoints``, and ``trend_slope`` is the final slope.
    Each of the ``holidays`` gets its own weight, regularised towards the shared holiday weight.
    """
    all_holidays = sorted(set().union(*holidays.values()))
    extra_penalties = [_CHANGEPOINT_PENALTY] * n_changepoints + [
        _HOLIDAY_PENALTY
    ] * len(holidays)

    def fit(y, temp):
        changepoints = (
            np.linspace(y.hours[0], y.hours[-1], n_changepoints + 2)[1:-1]
            .round()
            .astype(int)
        )
        days_to_changepoint = np.maximum(changepoints - y.hours[:, None], 0) / 24
        holiday_flags = (
            np.isin(y.hours // 24, holiday_days) for holiday_days in holidays.values()
        )
        extra_terms = ExtraTerms(
            np.column_stack([days_to_changepoint, *holiday_flags]), extra_penalties
        )
        design = Design(y, temp, all_holidays, extra_terms)
        (weights,) = design.fit([penalty])
        columns = _summarise_fits(design, [weights], [penalty])
        extra_weights = weights.calendar[len(weights.calendar) - len(extra_penalties) :]
        return columns | {
            "changepoints": [changepoints * clock.HOUR],
            "slope_changes": [extra_weights[:n_changepoints]],
            "holiday_names": [np.array(list(holidays), object)],
            "holiday_weights": [
                columns["holiday_weight"][0] + extra_weights[n_changepoints:]
            ],
        }

    return _apply_per_series(
        days, ["property_id"], f"{FIT_COLUMNS}, {MODEL_DETAILS}", fit
    )


def with_holdout_errors(candidates: DataFrame) -> DataFrame:
    """Add count and error metric columns for the ``valid_`` and ``test_`` forecasts."""
    return candidates.withColumns(
        {
            f"{split}_{name}": metric
            for split in _HOLDOUTS
            for name, metric in horizon_errors(f"{split}_y", f"{split}_yhat").items()
        }
    )


def fit_candidates(days: DataFrame, holidays: Sequence[int]) -> DataFrame:
    """Fit a model per penalty on each property's training actuals and forecast the held-out hours.

    The last 24 actuals form the test set and the preceding 48 the validation set. Each ``valid_``
    and ``test_`` forecast includes its inputs, actuals and errors. A series that is too short to
    train on yields one row with only ``n_train`` populated.
    """
    fit = partial(_fit_series_candidates, holidays=holidays)
    return with_holdout_errors(
        _apply_per_series(days, ["property_id"], CANDIDATE_COLUMNS, fit)
    )


def mark_chosen(candidates: DataFrame) -> DataFrame:
    """Flag each property's lowest validation MAE as ``chosen``, breaking ties by lowest penalty."""
    window = Window.partitionBy("property_id").orderBy(
        asc_nulls_last("valid_mae"), "candidate"
    )
    return candidates.withColumn("chosen", row_number().over(window) == 1)


def train(
    days: DataFrame, holidays: Sequence[int], keys: Sequence[str] = ("property_id",)
) -> DataFrame:
    """Like :func:`fit_candidates`, but tasks return only the best candidate for each series."""
    fit = partial(best_candidate, holidays=holidays)
    return with_holdout_errors(_apply_per_series(days, keys, CANDIDATE_COLUMNS, fit))


def train_requested(
    readings: DataFrame, requests: DataFrame, holidays: Sequence[int]
) -> DataFrame:
    """Train only the properties in the retraining requests from one monitoring pass."""
    causes = requests.select("property_id", "until_time")
    return train(pack_readings_by_day(readings, causes), holidays).join(
        causes, "property_id"
    )


def train_as_of(
    readings: DataFrame, causes: DataFrame, holidays: Sequence[int]
) -> DataFrame:
    """Train a model per (property, ``until_time``, ``judged_at``) on readings as of ``judged_at``.

    A property's history is shuffled once, however many retraining triggers it has in ``causes``.
    """
    ddl = f"{causes.schema.toNullable().toDDL()}, {CANDIDATE_COLUMNS}"
    schema = arrow_schema(ddl)

    def train_bundle(bundle_causes: pa.Table, versions: pa.Table) -> pa.Table:
        bundle_causes = bundle_causes.sort_by(
            [("property_id", "ascending"), ("judged_at", "ascending")]
        )
        values = zip(
            *(column.cast(pa.int64()).to_numpy() for column in bundle_causes.columns)
        )
        rows = (dict(zip(bundle_causes.column_names, row)) for row in values)
        histories, runs = Bundle(versions), []
        for property_id, property_causes in groupby(rows, itemgetter("property_id")):
            retrainer = Retrainer(histories.of(property_id), holidays)
            runs += [
                cause | retrainer.train(cause["judged_at"]) for cause in property_causes
            ]
        return pa.concat_tables(rows_to_tables(schema, runs)).combine_chunks()

    n_properties = causes.select("property_id").distinct().count()
    versions = reading_versions(readings, causes, "judged_at")
    cogrouped = group_into_bundles(causes, n_properties).cogroup(
        group_into_bundles(versions, n_properties)
    )
    return with_holdout_errors(cogrouped.applyInArrow(train_bundle, ddl))


def score_history(
    days: DataFrame, models: DataFrame, holidays: Sequence[int]
) -> DataFrame:
    """Predict every actual from each of the 24 preceding origins, using one model per property.

    Element h of ``yhat`` is the h-hour-ahead forecast, or null if the temperature or any of its
    lags is missing.
    """
    ddl = "property_id bigint, ds timestamp_ntz, model_version int, y double, yhat array<double>"
    schema = arrow_schema(ddl)

    def score_series(series: pa.Table, property_models: pa.Table) -> pa.Table:
        y = Measure.from_days(series, "y")
        if not len(y.hours) or not len(property_models):
            return schema.empty_table()
        (model,) = property_models.to_pylist()
        temps = Measure.from_days(series, "temp").exact(y.hours)
        calendar = build_calendar_features(
            y.hours, temps, model["trained_until"] / clock.HOUR, holidays
        )
        yhat = Weights.from_model(model).from_every_origin(
            calendar, y.windows(fill=False)[:, 1:]
        )
        columns = {"ds": y.hours * clock.HOUR, "y": y.values, "yhat": yhat}
        return to_table(schema, len(yhat), model | columns)

    numeric_models = models.withColumn(
        "trained_until", clock.to_micros("trained_until")
    ).drop("published_at")
    cogrouped = days.groupBy("property_id").cogroup(
        numeric_models.groupBy("property_id")
    )
    return cogrouped.applyInArrow(score_series, ddl)


def latest_days(days: DataFrame, n_actuals: int = HORIZON) -> DataFrame:
    """Return the days covering each property's last ``n_actuals`` plus the maximum lag lookback."""
    later_days_window = (
        Window.partitionBy("property_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_later_actuals = coalesce(
        F.sum(size(array_compact("y"))).over(later_days_window), lit(0)
    )
    return (
        days.withColumn("needed", n_later_actuals < n_actuals + MAX_LOOKBACK)
        .where("needed")
        .drop("needed")
    )


def diagonal(wide_forecasts: DataFrame, floor: float = FORECAST_FLOOR) -> DataFrame:
    """Extract each property's final forecast: element i of ``yhat`` from row i of its last 24."""
    step = HORIZON + 1 - col("from_end")
    return (
        last_n_per_key(wide_forecasts, ["property_id"], ["ds"], HORIZON)
        .withColumn("n_rows", count("*").over(Window.partitionBy("property_id")))
        .where(col("n_rows") == HORIZON)
        .select(
            "property_id",
            step.alias("step"),
            "ds",
            "y",
            floor_non_positive(element_at("yhat", step), floor).alias("yhat"),
        )
    )
