"""Missing-value handling, rounding and the logistic function."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, exp, expr, lit

SCORE_DECIMALS = 6
STATISTIC_DECIMALS = 9


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, passing expressions through unchanged."""
    return F.col(col) if isinstance(col, str) else col


def is_finite(*names: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    predicates = (
        f"`{name}` IS NOT NULL AND abs(`{name}`) < double('inf')" for name in names
    )
    return expr(" AND ".join(predicates) or "true")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null, preserving the column name."""
    return expr(f"if(abs(`{name}`) < double('inf'), `{name}`, null)").alias(name)


def round_score(col: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    """Round a column, by default to the six decimal places used to compare scores."""
    return F.round(col, decimals)


def logistic(log_odds: Column | str) -> Column:
    """Convert `log_odds` to a probability."""
    return 1.0 / (1.0 + exp(-as_column(log_odds)))


def linear(name: str, gradient: float, intercept: float = 0.0) -> Column:
    """Return `intercept + gradient * column`, or null where the column is not finite."""
    return intercept + gradient * finite_or_null(name)


def sum_columns(cols: Sequence[Column]) -> Column:
    """Sum columns using a balanced expression tree, which stays shallow even for many columns."""
    if len(cols) < 2:
        return cols[0] if cols else lit(0)
    middle = len(cols) // 2
    return sum_columns(cols[:middle]) + sum_columns(cols[middle:])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum_columns([condition.cast("int") for condition in conditions])


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, since `/` loses precision for large counts."""
    return call_function("div", dividend, lit(divisor))
