"""Terrain factors for sites and map cells, and the factor sets used as model inputs."""

from dataclasses import dataclass

FACTORS = (
    "slope",
    "rainfall",
    "lithology",
    "fault_distance",
    "twi",
    "river_distance",
    "road_distance",
    "curvature",
)
NUMERIC_FACTORS = tuple(name for name in FACTORS if name != "lithology")
ROCK_TYPES = ("Granite", "Limestone", "Mudstone")
WEAKEST_ROCK = "Mudstone"
INDICATOR_PREFIX = "lithology_"


@dataclass(frozen=True)
class FactorSet:
    """Model inputs: numeric factors followed by one-hot encoded rock types."""

    numeric: tuple[str, ...]
    rock_types: tuple[str, ...] = ROCK_TYPES

    @property
    def columns(self) -> tuple[str, ...]:
        """The source columns used to build the features."""
        return (*self.numeric, "lithology")

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in training order."""
        return (*self.numeric, *(INDICATOR_PREFIX + rock for rock in self.rock_types))


BASIC_FACTORS = FactorSet(("slope", "rainfall", "fault_distance"))
EXTENDED_FACTORS = FactorSet(NUMERIC_FACTORS)
