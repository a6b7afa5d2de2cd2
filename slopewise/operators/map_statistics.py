"""Summary statistics for a scored map, and validation against the site inventory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from slopewise.functions.labels import CLASS_COUNTS, class_count_aggs
from slopewise.functions.numeric import count_true, integer_divide
from slopewise.functions.rules import hazard_probability
from slopewise.operators.ordering import running_totals, tally


def area_statistics(scored_df: DataFrame) -> DataFrame:
    """Compute per-area scored and hazardous cell counts and mean, exact median, max probability."""
    counts_df = tally(
        scored_df, ["area_id"], "score", [F.count("*").alias("n")], is_rounded=True
    )
    n = col("n")
    n_before = col("n_before")
    total = col("n_total")
    probability = hazard_probability(col("score"))

    def probability_at(position: Column) -> Column:
        return F.max(when(position.between(n_before, n_before + n - 1), probability))

    median = (
        probability_at(integer_divide(total - 1, 2))
        + probability_at(integer_divide(total, 2))
    ) / 2
    return (
        running_totals(counts_df, ["area_id"], ["score"], ["n"])
        .groupBy("area_id")
        .agg(
            F.sum(n).alias("n_scored"),
            F.sum(when(col("score") > 0, n).otherwise(0)).alias("n_hazardous"),
            (F.sum(n * probability) / F.sum(n)).alias("mean_probability"),
            median.alias("median_probability"),
            F.max(probability).alias("max_probability"),
        )
    )


def with_site_counts(cells_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add per-cell counts of surveyed sites: `n_sites`, `n_safe` and `n_landslide`."""
    counts_df = sites_df.groupBy("cell_id").agg(
        F.count("*").alias("n_sites"), *class_count_aggs()
    )
    return cells_df.join(counts_df, "cell_id", "left").fillna(
        0, ["n_sites", *CLASS_COUNTS]
    )


def class_frequency_ratios(cells_df: DataFrame, bounds: Sequence[float]) -> DataFrame:
    """Compute each probability class's share of landslides divided by its share of cells.

    `cells_df` is the output of `with_site_counts`. Empty classes are included in the result.
    """
    class_no = 1 + count_true(col("probability") > bound for bound in bounds)
    counts_df = cells_df.groupBy(class_no.alias("class_no")).agg(
        F.count("*").alias("n_cells"),
        *(F.sum(name).alias(name) for name in CLASS_COUNTS),
    )

    def summarise_class(class_id: int) -> Column:
        counts = {
            name: zeroifnull(F.sum(when(col("class_no") == class_id, col(name))))
            for name in ("n_cells", *CLASS_COUNTS)
        }
        shares = (
            try_divide(counts[name], F.sum(name)) for name in ("n_landslide", "n_cells")
        )
        return struct(
            lit(class_id).alias("class_no"),
            *(count.alias(name) for name, count in counts.items()),
            try_divide(*shares).alias("frequency_ratio"),
        )

    summaries = array(*map(summarise_class, range(1, len(bounds) + 2)))
    return counts_df.agg(summaries.alias("lines")).select(inline("lines"))


def success_rates(cells_df: DataFrame) -> DataFrame:
    """Compute the success rate curve: landslides in the top 1%, 2%, ... 100% of cells by score.

    `cells_df` is the output of `with_site_counts`. All cells tied at a cutoff score are included.
    """
    count_aggs = [F.count("*").alias("n"), F.sum("n_landslide").alias("slides")]
    counts_df = tally(cells_df, [], "score", count_aggs, is_rounded=True)
    n_cells = col("n_total") - col("n_before")
    n_captured = col("slides_total") - col("slides_before")
    first_percent = (
        integer_divide(100 * (n_cells - col("n")), col("n_total")) + 1
    ).cast("int")
    last_percent = integer_divide(100 * n_cells, col("n_total")).cast("int")
    return (
        running_totals(counts_df, [], ["score"], ["n", "slides"])
        .filter(first_percent <= last_percent)
        .select(
            explode(sequence(first_percent, last_percent)).alias("top_percent"),
            col("score").alias("cutoff_score"),
            n_cells.alias("n_cells"),
            n_captured.alias("n_landslide"),
            try_divide(n_captured, "slides_total").alias("captured_share"),
        )
    )
