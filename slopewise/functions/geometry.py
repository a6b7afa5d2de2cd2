"""Euclidean distance expressions for map coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hypot

from slopewise.functions.numeric import finite_or_null

METRES_PER_UNIT = 50.0


def distance_to_point(x: float, y: float, scale: float = METRES_PER_UNIT) -> Column:
    """Return the distance from a row's `x` and `y` to a point, or null if either is not finite."""
    return scale * hypot(finite_or_null("x") - x, finite_or_null("y") - y)


def distance_to_line(
    axis: str, position: float, scale: float = METRES_PER_UNIT
) -> Column:
    """Return the distance to the infinite line where coordinate `axis` equals `position`."""
    return scale * F.abs(finite_or_null(axis) - position)
