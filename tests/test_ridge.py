"""Test the ridge solver against the equivalent full least-squares problem."""

import numpy as np
import pytest

from metercast.operators import ridge
from metercast.operators.ridge import (
    STEPS,
    Design,
    Measure,
    build_calendar_features,
    solve,
)

NO_TEMPERATURE = Measure(np.empty(0, int), np.empty(0))


def noisy_series(n_hours: int, seed: int = 0) -> tuple[Measure, Measure]:
    rng = np.random.default_rng(seed)
    hours = np.sort(
        rng.choice(np.arange(470_000, 470_000 + n_hours), n_hours * 9 // 10, False)
    )
    y = 3 + np.sin(2 * np.pi * hours / 24) + rng.normal(0, 0.2, len(hours))
    return Measure(hours, y), Measure(hours, rng.normal(5, 4, len(hours)))


def test_calendar_fourier_terms_match_model_table_order():
    hours = np.array([-7, 475_123])
    fourier_terms = [
        trig_fn(2 * np.pi * k * hours / 24 / period_days)
        for period_days, order in [(365.25, 6), (7, 3), (1, 6)]
        for k in range(1, order + 1)
        for trig_fn in (np.sin, np.cos)
    ]
    expected = np.array([[1, 1], (hours + 7) / 24, *fourier_terms, [1, 0], [8, 9]]).T
    assert build_calendar_features(hours, np.array([8, 9]), -7, [-1]) == pytest.approx(
        expected, abs=1e-9
    )


def test_block_elimination_matches_joint_solution_for_all_steps():
    design = Design(*noisy_series(300), holidays=[19_586])
    gram = design.gram()
    n_calendar = design.calendar.shape[1]
    (fit,) = solve(gram, [7.0])

    # Each step's regression selects its own lags from the same rows; calendar weights are shared.
    size = n_calendar + 24 * 24
    xtx, xty = np.zeros((size, size)), np.zeros(size)
    for step in range(24):
        feature_idx = np.r_[:n_calendar, n_calendar + 1 + step : n_calendar + 25 + step]
        weight_idx = np.r_[
            :n_calendar, n_calendar + 24 * step : n_calendar + 24 * step + 24
        ]
        xtx[np.ix_(weight_idx, weight_idx)] += gram[np.ix_(feature_idx, feature_idx)]
        xty[weight_idx] += gram[feature_idx, n_calendar]
    variance = gram.diagonal() / gram[0, 0] - (gram[0] / gram[0, 0]) ** 2
    penalty_factors = np.concatenate(
        [[factor] * width for _, width, factor in ridge.CALENDAR_TERMS]
    )
    calendar_penalties = (
        24 * 7.0 * penalty_factors * variance[:n_calendar].clip(min=0.5)
    )
    lag_penalties = np.full(24 * 24, ridge.LAG_PENALTY * variance[n_calendar:].max())
    expected = np.linalg.solve(
        xtx + np.diag(np.r_[calendar_penalties, lag_penalties]), xty
    )
    assert np.r_[fit.calendar, fit.lags.ravel()] == pytest.approx(expected, abs=1e-8)


def test_prefix_gram_matrix_is_unaffected_by_later_hours():
    y, temp = noisy_series(400)
    prefix_design = Design(y.until(y.hours[199]), temp, [])
    assert Design(y, temp, []).gram(200) == pytest.approx(prefix_design.gram())


def test_design_preserves_readings_and_interpolates_gaps_linearly():
    observed = {0: 1.0, 100: 101.0, 101: 5000.0, 104: 2.0}
    interpolated = (
        {hour: hour + 1.0 for hour in range(100)}
        | observed
        | {102: 3334.0, 103: 1668.0}
    )
    y = Measure(np.array(list(observed)), np.array(list(observed.values())))
    rows = []
    for hour, calendar in zip(
        observed, build_calendar_features(y.hours, np.zeros(4), 0, [])
    ):
        window = range(hour, hour - 48, -1)
        coverage = sum(h in observed for h in window) / 48
        rows.append(
            coverage * np.r_[calendar, [interpolated.get(h, 1.0) for h in window]]
        )
    assert Design(y, NO_TEMPERATURE, []).gram() == pytest.approx(
        np.transpose(rows) @ rows
    )


def test_weekly_weights_scale_with_peak_amplitude():
    hours = np.arange(8 * 168)
    norms = []
    for peak in (2, 10, 50):
        y = Measure(hours, np.where(hours % 168 == 30, peak, 1.0))
        (fit,) = Design(y, NO_TEMPERATURE, []).fit([2.0])
        norms.append(np.linalg.norm(fit.to_model(0)["weekly_weights"]))
    assert np.divide(norms, norms[0]) == pytest.approx([1, 9, 49], rel=0.05)


def test_incremental_design_reflects_corrected_readings():
    y, temp = noisy_series(1200)
    previous_design = Design(y.until(y.hours[900]), temp, [])
    previous_design.gram()
    corrected = Measure(
        y.hours, np.where(np.arange(len(y.hours)) == 600, 9.0, y.values)
    )
    incremental_gram = Design(corrected, temp, [], earlier=previous_design).gram()
    np.testing.assert_array_equal(incremental_gram, Design(corrected, temp, []).gram())


def test_extreme_values_are_rescaled_for_fitting():
    y, temp = noisy_series(300)
    (baseline,) = Design(y, temp, []).fit([2.0])
    scaled = [Measure(measure.hours, measure.values * 1e250) for measure in (y, temp)]
    (fit,) = Design(*scaled, []).fit([2.0])
    assert fit.lags == pytest.approx(baseline.lags)
    assert [*fit.calendar[:-1] / 1e250, fit.calendar[-1]] == pytest.approx(
        baseline.calendar
    )


def test_fit_recovers_known_coefficients():
    rng = np.random.default_rng(1)
    hours = np.arange(456_000, 456_000 + 2 * 8766)
    holidays = list(range(19_000, 19_740, 23))
    temp = rng.normal(5, 6, len(hours))
    signal = (
        5
        + 0.8 * np.sin(2 * np.pi * hours / 24)
        + 0.3 * np.cos(2 * np.pi * hours / 168)
        + 0.5 * np.cos(2 * np.pi * hours / 8766)
        - 0.7 * np.isin(hours // 24, holidays)
        - 0.04 * temp
    )
    y = Measure(hours, signal + rng.normal(0, 0.1, len(hours)))
    origin = hours[-25]
    (fit,) = solve(
        Design(y.until(origin), Measure(hours, temp), holidays).gram(), [0.01]
    )
    model = fit.to_model(origin - hours[0])
    assert model["temp_weight"] == pytest.approx(-0.04, abs=0.002)
    assert model["holiday_weight"] == pytest.approx(-0.7, abs=0.03)
    assert model["daily_weights"][:2] == pytest.approx([0.8, 0], abs=0.05)
    calendar = build_calendar_features(origin + STEPS, temp[-24:], hours[0], holidays)
    assert fit.forecast(calendar, y.lags(origin)) == pytest.approx(
        signal[-24:], abs=0.05
    )


@pytest.mark.parametrize(
    "values", [[2.0], [2.0] * 99, [1e-300] * 60, [1e-5, 1e100] * 40]
)
def test_degenerate_series_give_finite_positive_forecasts(values):
    y = Measure(np.arange(len(values)) ** 2, np.array(values))
    (fit,) = Design(y, NO_TEMPERATURE, []).fit([2.0])
    horizon = y.hours[-1] + STEPS
    yhat = fit.forecast(
        build_calendar_features(horizon, 0.0 * horizon, 0, []), y.lags(y.hours[-1])
    )
    assert np.isfinite(yhat).all() and (yhat > 0).all()
    if set(values) == {2.0}:
        assert yhat == pytest.approx(2.0)
