"""Per-property state for the streaming monitor. Timestamps are microseconds since the Unix epoch."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from metercast.functions.clock import DAY, HOUR
from metercast.operators.ridge import STEPS, mean_errors
from metercast.settings import HORIZON, RetrainRule

PACKED_SCHEMA = "property_id bigint, is_prediction boolean, versions binary"
STATE_SCHEMA = (
    "cursor bigint, last_origin bigint, last_judged_at bigint, n_retrains bigint, waiting binary, "
    "readings binary, predictions binary, settled binary, unpaired binary"
)

# Sentinel watermarks for before any input has arrived and after all input has arrived.
START_OF_TIME = -(2**62)
END_OF_TIME = 2**62

# Time from a forecast's origin to the end of its horizon.
HORIZON_DURATION = HORIZON * HOUR

# How long a reading with no matching prediction is retained in state. After eviction it is reloaded
# from history when needed, so this trades memory for reads without affecting any decision.
GRACE_PERIOD = 14 * DAY

# One version of the value for hour ``ds``, available from ``time`` onwards.
_VERSION_DTYPE = np.dtype(
    [("ds", "i8"), ("seq", "i8"), ("time", "i8"), ("value", "f8")]
)


class Decision(NamedTuple):
    """Evaluation result for one forecast. MAE and MAPE are NaN if there were too few pairs."""

    origin: int
    until_time: int
    judged_at: int
    n_pairs: int
    mae: float
    mape: float
    fired: bool
    n_retrains: int


def _is_last(*keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting the last row in each run of equal keys."""
    same_as_next = np.zeros(len(keys[0]), bool)
    same_as_next[:-1] = reduce(and_, (key[:-1] == key[1:] for key in keys))
    return ~same_as_next


def pack(events: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize the latest version per (ds, time) into one row per property and event type."""
    keys = ["property_id", "is_prediction", "ds", "time"]
    events = events.sort_by([(name, "ascending") for name in (*keys, "seq")])
    columns = {
        name: events[name].to_numpy(zero_copy_only=False)
        for name in events.column_names
    }
    is_latest = _is_last(*map(columns.get, keys))
    is_group_end = _is_last(*map(columns.get, keys[:2]))
    versions = np.rec.fromarrays(
        [columns[name][is_latest] for name in _VERSION_DTYPE.names], _VERSION_DTYPE
    )
    offsets = (
        np.append(0, is_latest.cumsum()[is_group_end]).astype("i4")
        * _VERSION_DTYPE.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(versions.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return (
        events.select(keys[:2]).filter(is_group_end).append_column("versions", packed)
    )


def unpack(packed: Iterable[bytes]) -> np.ndarray:
    """Deserialize the binary values produced by :func:`pack` into a single array of versions."""
    return np.frombuffer(b"".join(packed), _VERSION_DTYPE)


def logged(origin: int, yhat: Sequence[float]) -> np.ndarray:
    """Convert a full forecast to versions that supersede those from earlier origins."""
    issued_at = np.full(HORIZON, origin)
    return np.rec.fromarrays(
        [origin + STEPS * HOUR, issued_at, issued_at, yhat], _VERSION_DTYPE
    )


def needs_history(origin, ds, watermark: int, grace_period: int):
    """Return whether a new prediction may need readings evicted from state as of ``watermark``.

    Accepts scalars, arrays and Spark columns.
    """
    return (origin < watermark - HORIZON_DURATION) | (
        ds <= watermark - HORIZON_DURATION - grace_period
    )


def _empty_times() -> np.ndarray:
    return np.empty(0, "i8")


def _empty_versions() -> np.ndarray:
    return np.empty(0, _VERSION_DTYPE)


def _versions_between(versions: np.ndarray, after: int, until: int) -> np.ndarray:
    return versions[
        slice(*np.searchsorted(versions["ds"], [after, until], side="right"))
    ]


def _latest_indices(versions: np.ndarray, as_of: int) -> np.ndarray:
    """Return the index of each hour's highest ``seq`` among the versions available at ``as_of``."""
    available = np.flatnonzero(versions["time"] <= as_of)
    return available[_is_last(versions["ds"][available])]


def _toggle_hours(ranges: np.ndarray, hours: np.ndarray) -> np.ndarray:
    """Return the range boundaries with each of ``hours`` added, or removed if already present."""
    return (
        np.setxor1d(ranges, np.setxor1d(hours, hours + HOUR)) if len(hours) else ranges
    )


def _in_ranges(ranges: np.ndarray, versions: np.ndarray) -> np.ndarray:
    return np.searchsorted(ranges, versions["ds"], side="right") % 2 == 1


def _count_hours(ranges: np.ndarray) -> int:
    return int((ranges[1::2] - ranges[::2]).sum()) // HOUR


@dataclass
class Watch:
    """State for one property: its cursor, origins ``waiting`` for actuals, and buffered values.

    An actual/prediction pair older than the evaluation window only contributes to the pair count,
    so its values are evicted and its hour is recorded in ``settled``, an array of range boundaries.
    Hours with no prediction are likewise recorded in ``unpaired`` after ``GRACE_PERIOD``. State size
    therefore grows with the number of gaps rather than the length of the history. Origins at or
    before ``last_origin`` are late and are not evaluated.
    """

    cursor: int | None = None
    last_origin: int | None = None
    last_judged_at: int | None = None
    n_retrains: int = 0
    waiting: np.ndarray = field(default_factory=_empty_times)
    readings: np.ndarray = field(default_factory=_empty_versions)
    predictions: np.ndarray = field(default_factory=_empty_versions)
    settled: np.ndarray = field(default_factory=_empty_times)
    unpaired: np.ndarray = field(default_factory=_empty_times)

    @classmethod
    def from_state(cls, state: tuple) -> "Watch":
        """Deserialize a state row produced by :meth:`to_state`."""
        dtypes = ("i8", _VERSION_DTYPE, _VERSION_DTYPE, "i8", "i8")
        return cls(*state[:4], *map(np.frombuffer, state[4:], dtypes))

    def to_state(self) -> tuple:
        """Serialize to a row matching ``STATE_SCHEMA``."""
        scalars = (self.cursor, self.last_origin, self.last_judged_at, self.n_retrains)
        arrays = (
            self.waiting,
            self.readings,
            self.predictions,
            self.settled,
            self.unpaired,
        )
        return (*scalars, *(array.tobytes() for array in arrays))

    def take_in(
        self, readings: np.ndarray, predictions: np.ndarray, full_history: bool = False
    ) -> np.ndarray:
        """Merge reading and prediction versions into the state and return any late origins.

        A prediction with no value still registers its origin. If any row :func:`needs_history`,
        ``readings`` must contain the property's entire history and ``full_history`` must be set.
        """
        origins = np.unique(predictions["time"])
        is_on_time = origins > (
            START_OF_TIME if self.last_origin is None else self.last_origin
        )
        self.waiting = np.union1d(self.waiting, origins[is_on_time])
        if full_history:
            self.unpaired = _empty_times()

        def merge_versions(existing, incoming):
            combined = np.concatenate([existing, incoming])
            combined = combined.take(np.lexsort([combined["seq"], combined["ds"]]))
            return self._open(
                combined.compress(_is_last(combined["ds"], combined["time"]))
            )

        self.readings = merge_versions(
            self.readings, readings[~_in_ranges(self.unpaired, readings)]
        )
        self.predictions = merge_versions(
            self.predictions, predictions[~np.isnan(predictions["value"])]
        )
        return origins[~is_on_time]

    def revise(self, origin: int, yhat: np.ndarray) -> None:
        """Overwrite the values of a forecast that was just merged into the state."""
        in_horizon = _versions_between(
            self.predictions, origin, origin + HORIZON_DURATION
        )
        matches_origin = in_horizon["time"] == origin
        in_horizon["value"][matches_origin] = yhat[
            (in_horizon["ds"][matches_origin] - origin) // HOUR - 1
        ]

    def next_due(self) -> int | None:
        """Return when the oldest pending forecast is due, or None until readings reach its end."""
        if not len(self.waiting):
            return None
        horizon_end = int(self.waiting[0]) + HORIZON_DURATION
        arrival_times = self.readings["time"][
            np.searchsorted(self.readings["ds"], horizon_end) :
        ]
        return (
            max(int(arrival_times.min()), horizon_end) if len(arrival_times) else None
        )

    def decisions_before(self, watermark: int, rule: RetrainRule) -> Iterator[Decision]:
        """Lazily evaluate forecasts due before ``watermark``, up to which input must be complete."""
        while (due_at := self.next_due()) is not None and due_at < watermark:
            yield self._judge_next(due_at, rule)

    def judge_before(
        self, watermark: int, rule: RetrainRule, grace_period: int = GRACE_PERIOD
    ) -> list[Decision]:
        """Evaluate all forecasts due before ``watermark``, then evict state no longer needed."""
        decisions = list(self.decisions_before(watermark, rule))
        if self.last_origin is not None:
            self._settle_pairs(rule)
        self._trim_readings(watermark, grace_period)
        return decisions

    def _paired(self, as_of: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return matched actuals, their predictions and the open actuals count, up to the last evaluated hour."""
        bounds = self.cursor, self.last_origin + HORIZON_DURATION
        actuals = _versions_between(self.readings, *bounds)
        predictions = _versions_between(self.predictions, *bounds)
        actuals = actuals.take(_latest_indices(actuals, as_of))
        predictions = predictions.take(_latest_indices(predictions, self.last_origin))
        _, actual_idx, prediction_idx = np.intersect1d(
            actuals["ds"], predictions["ds"], True, return_indices=True
        )
        return actuals.take(actual_idx), predictions.take(prediction_idx), len(actuals)

    def _judge_next(self, evaluated_at: int, rule: RetrainRule) -> Decision:
        origin, self.waiting = int(self.waiting[0]), self.waiting[1:]
        self.last_origin, self.last_judged_at = origin, evaluated_at
        if self.cursor is None:
            self.cursor = origin + HOUR
        actuals, predictions, n_open_actuals = self._paired(evaluated_at)
        n_pairs = _count_hours(self.settled) + len(actuals)
        mae = np.nan
        mape = np.nan
        n_actuals = (
            _count_hours(self.settled) + _count_hours(self.unpaired) + n_open_actuals
        )
        if n_pairs >= rule.window and len(actuals):
            window = slice(-rule.window, None)
            mae, mape = mean_errors(
                actuals["value"][window], predictions["value"][window]
            )
        horizon_end = origin + HORIZON_DURATION
        if should_retrain := rule.breached(mae, mape) and rule.covered(
            n_pairs, n_actuals
        ):
            self.cursor, self.settled, self.unpaired = (
                horizon_end,
                _empty_times(),
                _empty_times(),
            )
            self.n_retrains += 1
        return Decision(
            origin,
            horizon_end,
            evaluated_at,
            n_pairs,
            mae,
            mape,
            should_retrain,
            self.n_retrains,
        )

    def _settle_pairs(self, rule: RetrainRule) -> None:
        expired_hours = self._paired(self.last_judged_at)[0]["ds"][: -rule.window]
        self.settled = _toggle_hours(self.settled, expired_hours)
        self.predictions = self._still_needed(self.predictions, self.last_origin)

    def _trim_readings(self, watermark: int, grace_period: int) -> None:
        readings = self._still_needed(self.readings, watermark - 1)
        cutoff = (
            int(self.waiting.min(initial=watermark - HORIZON_DURATION)) - grace_period
        )
        expired_hours = readings["ds"][
            (readings["ds"] <= cutoff) & (readings["time"] < watermark)
        ]
        expired_hours = np.setdiff1d(expired_hours, self.predictions["ds"])
        if len(expired_hours):
            readings = readings[~np.isin(readings["ds"], expired_hours)]
            if self.cursor is not None:
                self.unpaired = _toggle_hours(
                    self.unpaired, expired_hours[expired_hours > self.cursor]
                )
        self.readings = readings

    def _still_needed(self, versions: np.ndarray, as_of: int) -> np.ndarray:
        """Drop versions that were already superseded at ``as_of`` or belong to closed hours."""
        keep_mask = versions["time"] > as_of
        keep_mask[_latest_indices(versions, as_of)] = True
        return self._open(versions[keep_mask])

    def _open(self, versions: np.ndarray) -> np.ndarray:
        """Drop hours that are settled, or precede both the cursor and every pending horizon end."""
        if self.last_origin is None:
            return versions
        cutoff = min(self.cursor, self.last_origin + HORIZON_DURATION)
        return versions[(versions["ds"] > cutoff) & ~_in_ranges(self.settled, versions)]
