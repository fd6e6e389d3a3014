"""Error metrics. All of them ignore pairs where the actual or the prediction is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from metercast.functions.numbers import ColumnOrName, array_sum, as_column

# Double-precision machine epsilon, the conventional minimum denominator for percentage errors.
EPSILON = 2.0**-52


def absolute_error(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    """Return the absolute difference between an actual and its prediction."""
    return F.abs(as_column(y) - as_column(yhat))


def squared_error(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    """Return the squared difference between an actual and its prediction."""
    error = as_column(y) - as_column(yhat)
    return error * error


def percentage_error(
    y: ColumnOrName = "y", yhat: ColumnOrName = "yhat", smallest: float = 0.0
) -> Column:
    """Return the absolute error as a percentage of ``max(abs(y), smallest)``."""
    return try_divide(absolute_error(y, yhat), greatest(F.abs(y), lit(smallest))) * 100


def pair_count(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    """Aggregate: the number of rows with both an actual and a prediction."""
    return count(absolute_error(y, yhat))


def mae(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    """Aggregate: mean absolute error."""
    return avg(absolute_error(y, yhat))


def mse(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    """Aggregate: mean squared error."""
    return avg(squared_error(y, yhat))


def rmse(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    """Aggregate: root mean squared error."""
    return sqrt(mse(y, yhat))


def mape(
    y: ColumnOrName = "y", yhat: ColumnOrName = "yhat", smallest: float = 0.0
) -> Column:
    """Aggregate: mean absolute percentage error."""
    return avg(percentage_error(y, yhat, smallest))


def bias(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    """Aggregate: mean signed error; positive when predictions exceed the actuals."""
    return avg(as_column(yhat) - as_column(y))


def r2(y: ColumnOrName = "y", yhat: ColumnOrName = "yhat") -> Column:
    """Aggregate: coefficient of determination; null when all paired actuals are equal."""
    actual = when(as_column(yhat).isNotNull(), as_column(y))
    return when(
        F.min(actual) < F.max(actual), 1 - try_divide(mse(y, yhat), var_pop(actual))
    )


def horizon_errors(y: ColumnOrName, yhat: ColumnOrName) -> dict[str, Column]:
    """Compute the pair count ``n``, ``mae``, ``mse`` and ``mape`` of two arrays aligned by hour."""

    def compute_errors(error_fn):
        return array_compact(
            zip_with(y, yhat, lambda actual, pred: error_fn(actual, pred))
        )

    def mean_error(error_fn):
        return try_divide(array_sum(compute_errors(error_fn)), n)

    n = array_size(compute_errors(absolute_error)).cast("long")
    return {
        "n": n,
        "mae": mean_error(absolute_error),
        "mse": mean_error(squared_error),
        "mape": mean_error(percentage_error),
    }
