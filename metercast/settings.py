"""Constants shared by training, serving and monitoring."""

from dataclasses import dataclass
from typing import NamedTuple

# A forecast looks back 24 hours and predicts the next 24.
N_LAGS = 24
HORIZON = 24

# Rows held out at the end of a series for testing and validation, and the minimum training size.
TEST_SIZE = HORIZON
VALID_SIZE = N_LAGS + HORIZON
MIN_TRAIN_SIZE = N_LAGS + HORIZON

# Replacement values for non-positive readings and offline forecasts.
READING_FLOOR = 1e-5
FORECAST_FLOOR = 0.01

# Forecast days run from 15:00 to 15:00.
DAY_START_HOUR = 15

HOLIDAY_COUNTRY = "FI"

# Number of potential trend changepoints, evenly spaced over the history.
N_CHANGEPOINTS = 10


class Seasonality(NamedTuple):
    """A seasonal component modeled with ``order`` pairs of Fourier terms."""

    name: str
    period_hours: int
    order: int


# The yearly period assumes 365.25 days.
SEASONS = (
    Seasonality("yearly", 8766, 6),
    Seasonality("weekly", 168, 3),
    Seasonality("daily", 24, 6),
)


@dataclass(frozen=True)
class RetrainRule:
    """Thresholds that trigger retraining of a forecaster.

    The methods accept both Python numbers and Spark columns.

    Attributes:
        max_mae: Mean absolute error threshold.
        max_mape: Mean absolute percentage error threshold.
        window: Number of most recent reading/prediction pairs to evaluate.
        min_coverage_pct: Minimum predictions per hundred readings since the last retraining.
    """

    max_mae: float = 0.05
    max_mape: float = 20.0
    window: int = HORIZON
    min_coverage_pct: int = 1

    def breached(self, mae, mape):
        """Return whether both error metrics strictly exceed their thresholds."""
        return (mae > self.max_mae) & (mape > self.max_mape)

    def covered(self, n_predictions, n_actuals):
        """Return whether prediction coverage is high enough for the metrics to be meaningful."""
        return n_predictions * 100 >= n_actuals * self.min_coverage_pct


DEFAULT_RULE = RetrainRule()
