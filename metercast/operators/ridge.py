"""Ridge regression on a single property's hourly time series, run inside a Spark task.

The h-step-ahead forecast for hour t is ``calendar(t) @ beta + lags(t - h) @ W[h]``. All 24 steps
share one design matrix, with a row per hour holding its calendar features and 47 lagged values.
Fitting therefore needs only one Gram matrix, which can be updated incrementally with new history.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from metercast.settings import FORECAST_FLOOR, HORIZON, N_LAGS, SEASONS

STEPS = np.arange(1, HORIZON + 1)
MAX_LOOKBACK = N_LAGS + HORIZON - 1

# Calendar terms in design matrix order: (model column, number of weights, penalty factor).
# Trend and yearly seasonality are penalised heavily, as a few weeks of data estimate them poorly.
CALENDAR_TERMS = (
    ("base_level", 1, 0.0),
    ("trend_slope", 1, 10.0),
    ("yearly_weights", 12, 30.0),
    ("weekly_weights", 6, 5.0),
    ("daily_weights", 12, 0.5),
    ("holiday_weight", 1, 0.5),
    ("temp_weight", 1, 1.0),
)
# Holdout error is largely insensitive to the lag penalty, so it is not tuned.
LAG_PENALTY = 50.0

_NAMES, _WIDTHS, _PULLS = zip(*CALENDAR_TERMS, strict=True)
_N_CALENDAR = sum(_WIDTHS)
# Indices of each step's 24 lags within the target's lookback window, most recent first.
_STEP_LAGS = np.arange(HORIZON)[:, None] + np.arange(N_LAGS)
# Series with values above 2**_MAX_EXPONENT are rescaled for fitting to avoid overflow when squared.
_MAX_EXPONENT = 300
# Row interval for caching the cumulative Gram matrix, so a later design can resume from it.
_GRAM_ROWS = 256


def _isin_sorted(values: np.ndarray, sorted_ref: Sequence[int]) -> np.ndarray:
    return np.searchsorted(sorted_ref, values) < np.searchsorted(
        sorted_ref, values, side="right"
    )


@dataclass(frozen=True)
class Measure:
    """Observed consumption or temperature ``values``, indexed by ascending epoch ``hours``."""

    hours: np.ndarray
    values: np.ndarray

    @classmethod
    def from_days(cls, days: pa.Table, column: str) -> "Measure":
        """Flatten rows of (day, array of 24 values) into a series, dropping missing values."""
        day = days["day"].to_numpy()
        order = np.argsort(day)
        values = days[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        values = values.reshape(-1, 24)[order]
        is_observed = ~np.isnan(values)
        hours = day[order, None] * 24 + np.arange(24)
        return cls(hours[is_observed], values[is_observed])

    def until(self, hour: int) -> "Measure":
        """Return the observations up to and including ``hour``."""
        end = np.searchsorted(self.hours, hour, side="right")
        return Measure(self.hours[:end], self.values[:end])

    def filled(self, hours: np.ndarray) -> np.ndarray:
        """Return the values at ``hours``, filling gaps by linear interpolation.

        Out-of-range hours use the nearest observation. An empty series returns zeros.
        """
        if not len(self.hours):
            return np.zeros(hours.shape)
        return np.interp(hours, self.hours, self.values)

    def exact(self, hours: np.ndarray) -> np.ndarray:
        """Return the observed values at ``hours``, with NaN where missing."""
        found = _isin_sorted(hours, self.hours)
        values = np.full(hours.shape, np.nan)
        values[found] = self.values[np.searchsorted(self.hours, hours[found])]
        return values

    def lags(self, origin: int) -> np.ndarray:
        """Return the 24 gap-filled lags ending at ``origin``, oldest first, without look-ahead."""
        return self.until(origin).filled(np.arange(origin - N_LAGS, origin) + 1)

    def windows(self, fill: bool) -> np.ndarray:
        """Return a sliding window per observation: its value, then 47 lags, most recent first."""
        n_new = np.diff(self.hours, prepend=self.hours[0] - MAX_LOOKBACK - 1).clip(
            max=MAX_LOOKBACK + 1
        )
        position = n_new.cumsum() - 1
        # Materialise only the hours covered by a window, so long gaps use no extra memory.
        hours = np.arange(position[-1] + 1) + np.repeat(self.hours - position, n_new)
        dense = self.filled(hours) if fill else self.exact(hours)
        return sliding_window_view(dense, MAX_LOOKBACK + 1)[
            position - MAX_LOOKBACK, ::-1
        ]


def mean_errors(y: np.ndarray, yhat: np.ndarray) -> tuple[float, float]:
    """Return MAE and MAPE. A missing value makes both NaN, which never exceeds a threshold."""
    abs_error = np.abs(y - yhat)
    return float(abs_error.mean()), float(100 * (abs_error / y).mean())


def build_calendar_features(
    hours: np.ndarray, temps: np.ndarray, trend_start: float, holidays: Sequence[int]
) -> np.ndarray:
    """Build each hour's calendar features along a new last axis. ``holidays`` must be sorted."""
    terms = [np.stack([np.ones(hours.shape), (hours - trend_start) / 24], axis=-1)]
    for _, period, order in SEASONS:
        phasor = np.exp(2j * np.pi * (hours % period) / period)[..., None]
        # Viewed as float pairs, i * conj(phasor^k) gives the sine and cosine of harmonic k.
        terms.append(
            (1j * phasor.repeat(order, axis=-1).cumprod(axis=-1).conj()).view(float)
        )
    terms.append(np.stack([_isin_sorted(hours // 24, holidays), temps], axis=-1))
    return np.concatenate(terms, axis=-1)


@dataclass(frozen=True)
class Weights:
    """Model coefficients: shared ``calendar`` weights and one row of ``lags`` weights per step."""

    calendar: np.ndarray
    lags: np.ndarray

    @classmethod
    def from_model(cls, model: dict) -> "Weights":
        """Load weights from a model table row, whose trend is relative to ``trained_until``."""
        calendar = np.concatenate([model[name] for name in _NAMES], axis=None)
        return cls(calendar, np.reshape(model["lag_weights"], (HORIZON, N_LAGS)))

    def to_model(self, trained_hours: int) -> dict:
        """Convert to model table columns, rebasing the trend to the end of training.

        ``trained_hours`` is the time from the start of the trend to the end of training.
        """
        spans = zip(_NAMES, _WIDTHS, accumulate(_WIDTHS), strict=True)
        model = {
            name: self.calendar[end - width : end].squeeze()
            for name, width, end in spans
        }
        level = model["base_level"] + model["trend_slope"] * trained_hours / 24
        return model | {"base_level": level, "lag_weights": self.lags}

    def forecast(
        self, calendar: np.ndarray, lags: np.ndarray, floor: float = FORECAST_FLOOR
    ) -> np.ndarray:
        """Forecast 24 hours from their calendar features and the origin's lags (oldest first).

        Non-positive and NaN predictions are replaced with ``floor``.
        """
        yhat = np.nan_to_num(calendar @ self.calendar + self.lags @ lags[::-1])
        return np.where(yhat <= 0, floor, yhat)

    def from_every_origin(
        self, calendar: np.ndarray, earlier: np.ndarray
    ) -> np.ndarray:
        """Predict each hour at lead times of 1 to 24 hours; NaN where a required lag is missing."""
        lag_coefs, lag_mask = np.zeros((2, HORIZON, MAX_LOOKBACK))
        np.put_along_axis(lag_coefs, _STEP_LAGS, self.lags, axis=1)
        np.put_along_axis(lag_mask, _STEP_LAGS, 1.0, axis=1)
        missing = np.isnan(earlier)
        yhat = (calendar @ self.calendar)[:, None] + np.where(
            missing, 0.0, earlier
        ) @ lag_coefs.T
        return np.where(missing @ lag_mask.T > 0, np.nan, yhat)


class ExtraTerms(NamedTuple):
    """Additional calendar features: one row per observation and one penalty factor per term."""

    rows: np.ndarray
    pulls: Sequence[float]


def _scale_factor(values: np.ndarray) -> float:
    return 2.0 ** max(int(np.frexp(np.abs(values).max())[1]) - _MAX_EXPONENT, 0)


class Design:
    """The design matrix of a series. A row never depends on consumption after its own hour.

    Given an ``earlier`` design of the same series, calendar features and cached Gram matrices are
    reused up to the first changed row.
    """

    def __init__(
        self,
        y: Measure,
        temp: Measure,
        holidays: Sequence[int],
        extra_terms: ExtraTerms | None = None,
        earlier: "Design | None" = None,
    ):
        self.y = y
        self.temps = temp.filled(y.hours)
        self.windows = y.windows(fill=True)
        n_shared = self._n_shared_rows(earlier) if earlier else 0
        self.calendar = build_calendar_features(
            y.hours[n_shared:], self.temps[n_shared:], y.hours[0], holidays
        )
        self._extra_pulls = extra_terms.pulls if extra_terms else ()
        if extra_terms:
            self.calendar = np.hstack([self.calendar, extra_terms.rows[n_shared:]])
        self._grams = [0.0]
        if n_shared:
            self.calendar = np.vstack([earlier.calendar[:n_shared], self.calendar])
            self._grams = earlier._grams[: n_shared // _GRAM_ROWS + 1]

    @cached_property
    def _units(self) -> tuple[float, float]:
        return _scale_factor(self.y.values), _scale_factor(self.temps)

    def _n_shared_rows(self, other: "Design") -> int:
        n = min(len(self.temps), len(other.temps)) if self._units == other._units else 0
        pairs = zip(
            *(
                (design.y.hours, design.y.values, design.temps)
                for design in (self, other)
            )
        )
        return int(
            np.append(np.any([a[:n] != b[:n] for a, b in pairs], axis=0), True).argmax()
        )

    def _gram_of(self, start: int, end: int) -> np.ndarray:
        rows = np.hstack(
            [self.calendar[start:end], self.windows[start:end] / self._units[0]]
        )
        rows[:, _N_CALENDAR - 1] /= self._units[1]
        # Down-weight rows according to how many values in their window were imputed.
        hours = self.y.hours
        n_observed = (
            np.arange(start, end)
            + 1
            - np.searchsorted(hours, hours[start:end] - MAX_LOOKBACK)
        )
        rows *= n_observed[:, None] / (MAX_LOOKBACK + 1)
        return rows.T @ rows

    def gram(self, n_rows: int | None = None) -> np.ndarray:
        """Return the Gram matrix of the first ``n_rows`` rows (all rows by default)."""
        n_rows = len(self.temps) if n_rows is None else n_rows
        for end in range(len(self._grams) * _GRAM_ROWS, n_rows + 1, _GRAM_ROWS):
            self._grams.append(self._grams[-1] + self._gram_of(end - _GRAM_ROWS, end))
        n_blocks = n_rows // _GRAM_ROWS
        return self._grams[n_blocks] + self._gram_of(n_blocks * _GRAM_ROWS, n_rows)

    def fit(
        self, penalties: Sequence[float], n_rows: int | None = None
    ) -> list[Weights]:
        """Fit one set of weights per penalty, expressed in the original units of the series."""
        scales = np.full(self.calendar.shape[1], self._units[0])
        scales[_N_CALENDAR - 1] /= self._units[1]
        fits = solve(self.gram(n_rows), penalties, self._extra_pulls)
        return [Weights(fit.calendar * scales, fit.lags) for fit in fits]

    def daily_errors(self, fits: Sequence[Weights], origin_hour: int) -> np.ndarray:
        """Return each fit's absolute error per row, forecasting from the preceding daily origin."""
        step = (self.y.hours - origin_hour - 1) % HORIZON
        lags = np.take_along_axis(self.windows[:, 1:], _STEP_LAGS[step], axis=1)
        predictions = [
            self.calendar @ fit.calendar + np.einsum("ij,ij->i", lags, fit.lags[step])
            for fit in fits
        ]
        return np.abs(predictions - self.y.values)


def solve(
    gram: np.ndarray,
    penalties: Sequence[float],
    extra_penalty_factors: Sequence[float] = (),
) -> list[Weights]:
    """Solve the ridge regression jointly for all steps, once per calendar weight penalty.

    Penalties scale with each term's variance, so a penalty of n has roughly the weight of n rows.
    The lag weights of every step are eliminated first (Schur complement), leaving one small linear
    system per penalty.
    """
    target = _N_CALENDAR + len(extra_penalty_factors)
    mean = gram[0] / gram[0, 0]
    variance = np.maximum(
        gram.diagonal() / gram[0, 0] - mean**2, 1e-6 * mean**2 + 1e-24
    )
    penalty_factors = np.append(np.repeat(_PULLS, _WIDTHS), extra_penalty_factors)
    calendar_reg = np.diag(penalty_factors * variance[:target].clip(min=0.5))
    lag_reg = LAG_PENALTY * variance[target:].max() * np.eye(N_LAGS)

    lag_idx = _STEP_LAGS + target + 1
    cross_gram = gram[lag_idx, : target + 1]
    lag_coef = np.linalg.solve(
        gram[lag_idx[:, :, None], lag_idx[:, None, :]] + lag_reg, cross_gram
    )
    explained = np.tensordot(cross_gram, lag_coef, axes=([0, 1], [0, 1])) / HORIZON
    reduced = gram[:target, : target + 1] - explained[:target]

    def fit_with_penalty(penalty):
        calendar = np.linalg.solve(
            reduced[:, :target] + penalty * calendar_reg, reduced[:, target]
        )
        return Weights(calendar, lag_coef @ np.append(-calendar, 1.0))

    return [fit_with_penalty(penalty) for penalty in penalties]
