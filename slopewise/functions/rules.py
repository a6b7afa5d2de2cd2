"""Hazard rules: weighted indices over terrain factors that compile to column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from slopewise.functions.numeric import is_finite, logistic, sum_columns

POINTS_PER_LOG_ODDS = 10.0


@dataclass(frozen=True)
class Linear:
    """A term proportional to a factor's offset from `centre`."""

    factor: str
    weight: float
    centre: float = 0.0

    def points(self) -> Column:
        """Return this term's score for each row."""
        return float(self.weight) * (col(self.factor) - float(self.centre))


@dataclass(frozen=True)
class Bands:
    """A binned term that uses the first `(bound, points)` band where `value < bound`."""

    factor: str
    bands: tuple[tuple[float, float], ...]

    def points(self) -> Column:
        """Return this term's score for each row, or 0 if no band matches."""
        value = col(self.factor)
        matches = (when(value < bound, float(points)) for bound, points in self.bands)
        return coalesce(*matches, lit(0.0))


@dataclass(frozen=True)
class Category:
    """A term that scores an exact match on a categorical factor."""

    factor: str
    value: str
    weight: float

    def points(self) -> Column:
        """Return `weight` where the factor matches, and 0 otherwise (including null)."""
        return when(col(self.factor) == self.value, float(self.weight)).otherwise(0.0)


Term = Linear | Bands | Category


@dataclass(frozen=True)
class Rule:
    """A sum of terms. A positive score means a landslide probability above 0.5."""

    terms: tuple[Term, ...]

    @property
    def factors(self) -> tuple[str, ...]:
        """The rule's input columns."""
        return tuple(dict.fromkeys(term.factor for term in self.terms))

    @property
    def numeric_factors(self) -> tuple[str, ...]:
        """The columns that must be finite for a row to be scored."""
        numeric_terms = (term for term in self.terms if not isinstance(term, Category))
        return tuple(dict.fromkeys(term.factor for term in numeric_terms))

    def only(self, factor: str) -> "Rule":
        """Return a rule containing only the terms for `factor`."""
        return Rule(tuple(term for term in self.terms if term.factor == factor))

    def points(self) -> Column:
        """Return the unrounded sum of the terms, or null if any numeric input is not finite."""
        total = sum_columns([term.points() for term in self.terms])
        return when(is_finite(*self.numeric_factors), total)


def hazard_probability(score: Column) -> Column:
    """Convert a rule score to a landslide probability."""
    return logistic(score / POINTS_PER_LOG_ODDS)


# Weights, centres and band bounds (m) of the standard four-factor and eight-factor indices.
BASIC_RULE = Rule(
    (
        Linear("slope", 0.5, centre=20),
        Linear("rainfall", 0.2, centre=80),
        Category("lithology", "Mudstone", 20),
        Category("lithology", "Granite", -10),
        Bands("fault_distance", ((500, 15),)),
    )
)
EXTENDED_RULE = Rule(
    (
        *BASIC_RULE.terms,
        Linear("twi", 1.0, centre=8),
        Bands("river_distance", ((300, 10), (800, 5))),
        Bands("road_distance", ((200, 8), (500, 4))),
        Linear("curvature", -5),
    )
)
