"""Monitor decisions are independent of batch boundaries, and the state size stays bounded."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metercast.functions.clock import DAY, HOUR
from metercast.settings import DEFAULT_RULE, RetrainRule
from metercast.streaming.watch import (
    END_OF_TIME,
    GRACE_PERIOD,
    Watch,
    needs_history,
    pack,
    unpack,
)
from tests.compare import close


def event(is_prediction: bool, ds: int, time: int, value: float, seq: int) -> dict:
    timestamps = {"ds": ds * HOUR, "time": time * HOUR}
    return {
        "property_id": 1,
        "is_prediction": is_prediction,
        "seq": seq,
        "value": value,
    } | timestamps


def unpack_readings_and_predictions(events):
    packed = pack(pa.RecordBatch.from_pylist(events)).to_pandas()
    return (
        unpack(packed.versions[packed.is_prediction == flag]) for flag in (False, True)
    )


def replay(batches, rule, grace=GRACE_PERIOD):
    """Replay the batches and return the decisions and the final serialized state size in bytes."""
    watch, decisions, history, now = Watch(), [], [], -END_OF_TIME
    for batch in filter(None, batches):
        history += batch
        readings, log = unpack_readings_and_predictions(batch)
        if reload_history := needs_history(log["time"], log["ds"], now, grace).any():
            readings, _ = unpack_readings_and_predictions(history)
        watch.take_in(readings, log, reload_history)
        now = max(now, batch[-1]["time"])
        decisions += watch.judge_before(now, rule, grace)
        watch = Watch.from_state(watch.to_state())
    state_size = sum(
        len(field) for field in watch.to_state() if isinstance(field, bytes)
    )
    return decisions + watch.judge_before(END_OF_TIME, rule), state_size


def reference_decisions(events, rule):
    by_seq = sorted(events, key=lambda row: row["seq"])
    readings = [row for row in by_seq if not row["is_prediction"]]
    predictions = [row for row in by_seq if row["is_prediction"]]
    origins = sorted({row["time"] for row in predictions})
    cursor, n_retrains = origins[0] + HOUR, 0
    for origin in origins:
        horizon_end = origin + 24 * HOUR
        arrival_times = [row["time"] for row in readings if row["ds"] >= horizon_end]
        if not arrival_times:
            return
        evaluated_at = max(min(arrival_times), horizon_end)
        y = {
            r["ds"]: r["value"]
            for r in readings
            if r["time"] <= evaluated_at and cursor < r["ds"] <= horizon_end
        }
        yhat = {
            r["ds"]: r["value"]
            for r in predictions
            if r["time"] <= origin and r["value"] > 0
        }
        hours = sorted(y.keys() & yhat.keys())
        window_hours = hours[-rule.window :]
        errors = [
            (abs(y[ds] - yhat[ds]), 100 * abs(1 - yhat[ds] / y[ds]))
            for ds in window_hours
        ]
        mae, mape = (
            np.mean(errors, axis=0) if len(hours) >= rule.window else (np.nan, np.nan)
        )
        fired = bool(rule.breached(mae, mape) and rule.covered(len(hours), len(y)))
        cursor, n_retrains = horizon_end if fired else cursor, n_retrains + fired
        yield origin, horizon_end, evaluated_at, len(
            hours
        ), mae, mape, fired, n_retrains


@settings(deadline=None, database=None, max_examples=150)
@given(st.randoms(use_true_random=True), st.lists(st.integers(0, 700), max_size=30))
def test_decisions_do_not_depend_on_batching(rng, boundaries):
    rule = RetrainRule(max_mae=0.9, window=4, min_coverage_pct=50)
    seqs = iter(rng.sample(range(1000), 1000))
    events = [
        event(
            False,
            ds,
            ds + rng.choice([0, 0, 3, 40, 90, -30]),
            rng.uniform(1, 3),
            next(seqs),
        )
        for ds in rng.choices(range(-100, 150), k=400)
    ]
    for origin in rng.sample(range(-60, 150), 15):
        for ds in rng.choices(range(origin - 30, origin + 30), k=20):
            value = rng.choice([rng.uniform(1, 3)] * 5 + [np.nan])
            events.append(
                event(True, ds, origin, value, next(seqs) if value > 0 else -1)
            )
    events.sort(key=lambda row: row["time"])
    batches = [
        events[start:end]
        for start, end in pairwise([0, *sorted(boundaries), len(events)])
    ]
    assert close(replay(batches, rule)[0], list(reference_decisions(events, rule)))


@pytest.mark.parametrize("grace", [0, DAY, GRACE_PERIOD, 1000 * DAY])
@settings(deadline=None, database=None, max_examples=15)
@given(st.randoms(use_true_random=True), st.sampled_from([0, 30, 700]))
def test_grace_period_does_not_affect_decisions_over_sixty_days(grace, rng, log_delay):
    rule = RetrainRule(max_mae=0.8, window=12, min_coverage_pct=3)
    n_hours = 24 * 60
    seqs = iter(rng.sample(range(3000), 3000))
    events = [
        event(
            False,
            ds,
            ds + rng.choice([0, 0, 3, 90, 800, -30]),
            rng.uniform(1, 3),
            next(seqs),
        )
        for ds in rng.choices(range(n_hours), k=2000)
    ]
    for origin in rng.sample(range(n_hours), 20):
        for ds in [*rng.choices(range(origin + 1), k=6), origin + 1, origin + 24]:
            events.append(event(True, ds, origin, rng.uniform(1, 3), next(seqs)))
    events.sort(key=lambda row: row["time"] + row["is_prediction"] * log_delay * HOUR)
    reading_indices = [i for i, row in enumerate(events) if not row["is_prediction"]]
    boundaries = [0, *sorted(rng.sample(reading_indices, 40)), len(events)]
    decisions, _ = replay(
        [events[start:end] for start, end in pairwise(boundaries)], rule, grace
    )
    assert close(decisions, list(reference_decisions(events, rule)))


def test_state_does_not_grow_when_forecasts_are_accurate():
    def make_daily_batch(origin):
        hours = range(origin + 1, origin + 25)
        predictions = [event(True, ds, origin, 1.0, ds) for ds in hours]
        return predictions + [event(False, ds, origin + 24, 1.0, ds) for ds in hours]

    def measure_state_size(n_days):
        decisions, state_size = replay(
            [make_daily_batch(24 * i) for i in range(n_days)], DEFAULT_RULE
        )
        assert decisions[-1].n_pairs == 24 * n_days - 1
        return state_size

    assert measure_state_size(400) == measure_state_size(4)


@pytest.mark.parametrize(("n_days", "fires"), [(40, True), (400, False)])
def test_unpredicted_hours_count_toward_coverage_after_eviction(n_days, fires):
    def make_predictions(origin, hours):
        return [event(True, ds, origin, 2.0, ds) for ds in hours]

    last_origin = 24 * (n_days - 1)
    batches = [
        [event(False, ds, end, 1.0, ds) for ds in range(end - 23, end + 1)]
        for end in range(24, last_origin + 25, 24)
    ]
    batches[0][:0] = make_predictions(0, range(1, 25))
    batches[-1][:0] = make_predictions(
        last_origin, [30, *range(last_origin + 1, last_origin + 25)]
    )
    decisions, state_size = replay(batches, DEFAULT_RULE)
    assert close(decisions, list(reference_decisions(sum(batches, []), DEFAULT_RULE)))
    assert (decisions[-1].n_pairs, decisions[-1].fired) == (48, fires)
    assert state_size < 15_000


def test_superseded_versions_are_evicted_in_every_batch():
    revision_batches = [[event(False, 1, 1 + n, float(n), n)] for n in range(200)]
    assert (
        replay(revision_batches, DEFAULT_RULE)[1]
        == replay(revision_batches[:2], DEFAULT_RULE)[1]
    )
