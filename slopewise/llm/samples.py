"""Training samples whose size does not grow with the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, struct, xxhash64


def bounded_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to about `sample_size` distinct rows, chosen by content hash in one narrow scan."""
    fraction = sample_size / max(df.count(), 1)
    normalised_hash = shiftrightunsigned(xxhash64(struct("*")), 11) / 2**53
    return df.filter(normalised_hash < fraction).distinct()
