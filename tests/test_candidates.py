"""Training computes errors over the full history only for the selected candidate."""

import numpy as np
import pytest

from metercast.operators.ridge import Design, Measure
from metercast.operators.training import PENALTIES, best_candidate


def test_computes_training_errors_only_for_best_candidate(monkeypatch):
    rng = np.random.default_rng(0)
    hours = np.arange(400)
    scored_fits = []
    daily_errors = Design.daily_errors

    def daily_errors_spy(design, fits, origin_hour):
        scored_fits.extend(fits)
        return daily_errors(design, fits, origin_hour)

    monkeypatch.setattr(Design, "daily_errors", daily_errors_spy)
    best = best_candidate(
        Measure(hours, 1 + rng.random(400)), Measure(hours, rng.random(400)), []
    )
    (fit,) = scored_fits
    assert fit.lags == pytest.approx(best["lag_weights"][0])
    assert best["penalty"] == [PENALTIES[best["candidate"][0] - 1]]
