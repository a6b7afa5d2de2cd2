"""Mix data sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, every document is included once, and a second time with
probability 0.4. The cube method (Deville and Tillé, 2004) balances the sample so that each source
meets its planned word and document counts; independent sampling would be skewed by a few long
texts. The flight phase runs independently on bounded-size blocks and leaves two documents undecided
per block. These are regrouped until a source has a single block, which runs the landing phase. In
that block, meeting the target takes priority over equal inclusion probabilities for the few
documents that are too long for the others to offset.

A null text has zero words, and a null source is treated as a regular source. Rows with the same id
and source (null-safe) are sampled together. The sample depends on the seed, not on partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from slopewise.llm.cube import (
    N_CONSTRAINTS,
    run_flight_phase,
    run_longest_first_flight,
    run_landing_phase,
)
from slopewise.llm.rows import pack_rows, row_key, join_decisions
from slopewise.operators.ordering import with_sorted_index
from slopewise.runtime import stash_scope, checkpoint_to_parquet

# Number of flight steps that update the whole block; the rest update three documents each.
_WIDE_STEPS = 256

WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix whose target size is `share` times the corpus word count.

    `max_repeats` caps how often a source is repeated. `block_rows` is the number of documents per
    flight-phase block.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 42
    block_rows: int = 2_000

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or self.max_repeats < 1
            or self.block_rows < 2 * N_CONSTRAINTS
        ):
            raise ValueError(f"invalid settings: {self}")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, falling back to `default`."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def cycled_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns the weights in `cycle` to sources round-robin.

    Sources are ordered by code point, nulls last.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("is_unnamed", isnull("source"))
        indexed_sources = with_sorted_index(
            sources, ["is_unnamed", "source"], "source_no"
        )
        cycle_index = (col("source_no") % len(cycle)).cast("int")
        return indexed_sources.withColumn(
            "weight", get(lit(list(map(float, cycle))), cycle_index)
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    settings: MixSettings = MixSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many `copies` of each document to include.

    `weight_fn` adds a `weight` column to the sources.

    Returns one row per document: `key`, `source`, its `size` in words, its source's `source_size`
    and `target`, `copies`, and `taken` (the word count across all copies).
    """
    with stash_scope(docs.sparkSession) as persist_result:
        doc_sizes = _compute_document_sizes(docs, key, text, source)
        mix_plan = doc_sizes.join(
            _sample_copy_counts(doc_sizes, weight_fn, settings), "key"
        ).select(
            col("id").alias(key),
            col("source").alias(source),
            "size",
            "source_size",
            "target",
            "copies",
            (col("copies") * col("size")).alias("taken"),
        )
        return persist_result(mix_plan)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    settings: MixSettings = MixSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the mixed corpus, with each document repeated unchanged as `plan_mix` specifies."""
    with stash_scope(docs.sparkSession) as persist_result:
        copy_counts = _sample_copy_counts(
            _compute_document_sizes(docs, key, text, source), weight_fn, settings
        )
        nonzero_counts = persist_result(
            copy_counts.filter("copies > 0").select("key", "copies")
        )
    sampled_docs = join_decisions(
        pack_rows(docs, row_key(source, key)), nonzero_counts, "key", "inner"
    )
    return sampled_docs.withColumn(
        "copy_no", explode(sequence(lit(1), "copies"))
    ).select("row.*")


def with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's `target` word count, computed from its `source_size` and `weight`.

    Targets are proportional to the weights and capped by `max_repeats`. Any excess over a cap is
    redistributed among the other sources. Null and negative weights are treated as zero.
    """
    weight = greatest(col("weight"), lit(0.0))
    cap = col("source_size") * float(settings.max_repeats)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < weight * words_per_weight
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        new_words_per_weight = (
            settings.share * total_words - capped_words
        ) / uncapped_weight
        words_per_weight = max(words_per_weight, new_words_per_weight)
        prev_n_capped = n_capped


def _compute_document_sizes(
    docs: DataFrame, key: str, text: str, source: str
) -> DataFrame:
    columns = (
        col(key).alias("id"),
        col(source).alias("source"),
        word_count(text).alias("size"),
    )
    return checkpoint_to_parquet(docs.select(*columns)).select(
        "*", row_key("source", "id")
    )


def _sample_copy_counts(
    doc_sizes: DataFrame, weight_fn: WeightFunction, settings: MixSettings
) -> DataFrame:
    """Return the sampled `copies` for each `key`, with its source's `source_size` and `target`."""
    doc_sizes = doc_sizes.withColumn("stratum", struct("source"))
    agg_exprs = F.sum("size").alias("source_size"), count("*").alias("source_rows")
    sources = checkpoint_to_parquet(
        doc_sizes.groupBy("stratum", "source").agg(*agg_exprs)
    )
    sources = with_targets(checkpoint_to_parquet(weight_fn(sources)), settings)
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sampling_units = (
        doc_sizes.groupBy("stratum", "key")
        .agg(count("*").alias("n_rows"), F.sum("size").alias("n_words"))
        .join(
            sources.select("stratum", "source_size", "source_rows", "target"), "stratum"
        )
        .withColumns(
            {
                "copies": floor(sampling_rate),
                "chance": sampling_rate - floor(sampling_rate),
            }
        )
    )

    max_source_rows = sources.agg(F.max("source_rows")).first()[0] or 0
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided_dfs = []
    rows_per_block = settings.block_rows
    while True:
        flight_results = checkpoint_to_parquet(
            _run_block_flights(
                sampling_units, rows_per_block, settings.seed, level=len(decided_dfs)
            )
        )
        decided_dfs.append(flight_results.filter(~is_undecided))
        if rows_per_block >= max_source_rows:
            break
        sampling_units = flight_results.filter(is_undecided)
        rows_per_block *= settings.block_rows // N_CONSTRAINTS
    copies = (col("copies") + col("chance")).cast("int").alias("copies")
    return reduce(DataFrame.unionByName, decided_dfs).select(
        "key", "source_size", "target", copies
    )


def _run_block_flights(
    sampling_units: DataFrame, rows_per_block: int, seed: int, level: int
) -> DataFrame:
    """Run the flight phase on each block, then the landing phase for single-block sources."""
    output_columns = sampling_units.columns

    def sample_block(block: pa.Table) -> pa.Table:
        # Process long documents first, so that those left for the landing phase tend to be short.
        block = block.sort_by([("n_words", "descending"), ("lot", "ascending")])
        balancing_vars = block["n_rows"].to_pylist(), block["n_words"].to_pylist()
        is_final_block = block["n_blocks"][0].as_py() == 1
        draw_uniform = np.random.default_rng(
            block["lot"].to_numpy().view(np.uint64).sum()
        ).random
        probs = block["chance"].to_pylist()
        probs = run_longest_first_flight(
            probs, *balancing_vars, draw_uniform(_WIDE_STEPS), will_land=is_final_block
        )
        probs = run_flight_phase(
            probs, *balancing_vars, draw_uniform(len(block)).tolist()
        )
        if is_final_block:
            probs = run_landing_phase(probs, *balancing_vars)
        return (
            block.drop_columns("chance")
            .append_column("chance", [probs])
            .select(output_columns)
        )

    return (
        sampling_units.withColumn("lot", xxhash64(lit(seed), lit(level), "key"))
        .withColumn("n_blocks", ceil(col("source_rows") / rows_per_block))
        .withColumn("block_no", pmod("lot", "n_blocks"))
        .groupBy("stratum", "block_no")
        .applyInArrow(sample_block, sampling_units.schema)
    )
