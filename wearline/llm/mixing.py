"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.groups import unique_column_name, join_groups
from wearline.sources.folders import materialize

# Adds a `weight` column to a DataFrame with one row per source.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings. The mix has `scale` times the corpus's words, and repeats a source at most `max_repeats` times.

    A few long documents can push a small source far from its target. Each source therefore tries `seed_trials` seeds,
    starting at `seed`, and uses the one whose sample is closest to the target. This biases the sampling probability
    only of documents long enough to affect which seed is chosen. With one trial, all draws are independent.
    """

    scale: float = 1.0
    max_repeats: int = 3
    seed: int = 42
    seed_trials: int = 32


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None applies to documents with a null source."""
    map_args = [
        F.lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    mapped_weight = F.try_element_at(
        F.create_map(*map_args).cast("map<string, double>"), F.col("source")
    )
    weight = F.when(F.isnull("source"), float(weights.get(None, default))).otherwise(
        F.coalesce(mapped_weight, F.lit(default))
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(*weights: float) -> Weighting:
    """Assign the weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned = materialize(
            sources.repartitionByRange(order).withColumn("part", F.spark_partition_id())
        )
        # One row per range partition, so both the window and the broadcast are bounded by the partition count.
        offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
        partition_offsets = (
            partitioned.groupBy("part").count().select("part", offset.alias("earlier"))
        )
        index = (
            F.col("earlier")
            + F.row_number().over(Window.partitionBy("part").orderBy(order))
            - 1
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (index % len(weights)).cast("int"),
        )
        return partitioned.join(F.broadcast(partition_offsets), "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def _words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Return the words allocated per unit of weight, after redistributing the excess from capped sources."""
    cap = settings.max_repeats * F.col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (settings.scale * total_words - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            return level
        level = next_level


def compute_sampling_rates(
    sizes: DataFrame, weighting: Weighting, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute each source's sampling rate from per-document (source, size) rows.

    Returns source, source_documents, source_size, weight, target and rate. The rate is the expected number of copies
    of each document. A source with no words or no weight has target and rate 0.
    """
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("source_documents"), F.sum("size").alias("source_size")
    )
    sources = materialize(weighting(materialize(totals)))
    words_per_weight = _words_per_weight(sources, settings)
    target = F.least(
        words_per_weight * F.col("weight"),
        (settings.max_repeats * F.col("source_size")).cast("double"),
    )
    return sources.withColumns(
        {
            "target": target,
            "rate": F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        }
    )


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    """Return floor(rate), plus one with probability equal to its fractional part, sampled by hashing `doc_id`."""
    uniform = F.shiftrightunsigned(F.xxhash64(seed.cast("long"), "doc_id"), 11) / float(
        2**53
    )
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")


def _document_sizes(documents: DataFrame) -> DataFrame:
    return materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )


def _rates_with_best_seed(
    sizes: DataFrame, weighting: Weighting, settings: MixSettings
) -> DataFrame:
    """Extend `compute_sampling_rates` with the `seed` that brings each source closest to its target (lowest on ties)."""

    def evaluate_seed(seed: int) -> Column:
        sampled_words = F.sum(
            _sample_copy_count(F.col("rate"), F.lit(seed)) * F.col("size")
        )
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"),
            F.lit(seed).alias("seed"),
        )

    rates = compute_sampling_rates(sizes, weighting, settings)
    trials = F.array(
        *(
            evaluate_seed(settings.seed + offset)
            for offset in range(settings.seed_trials)
        )
    )
    by_source = join_groups(sizes, rates, "source", "source_documents").groupBy(
        *rates.columns
    )
    return materialize(by_source.agg(F.array_min(trials)["seed"].alias("seed")))


def plan_mix(
    documents: DataFrame, weighting: Weighting, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the sampling plan for each (doc_id, text, source) row, including rows with zero copies.

    Returns doc_id, size (word count), source_size, target, taken (words across all copies), source, rate and copies.
    A null text has size 0, and null is treated as a separate source. Duplicate rows are counted individually. Rows
    with the same source and id, including a null id, share a random draw, so results are reproducible regardless of
    partitioning. Empty input gives empty output.
    """
    sizes = _document_sizes(documents)
    with_rates = join_groups(
        sizes,
        _rates_with_best_seed(sizes, weighting, settings),
        "source",
        "source_documents",
    )
    copies = _sample_copy_count(F.col("rate"), F.col("seed"))
    sampled_words = (copies * F.col("size")).alias("taken")
    return with_rates.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        copies.alias("copies"),
    )


def mix_sources(
    documents: DataFrame, weighting: Weighting, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the mixed corpus, with each row and all its columns repeated as many times as `plan_mix` specifies.

    `copy_no` numbers a row's copies from 1, and overwrites any existing column of that name.
    """
    required_cols = ("rate", "seed", "source_documents")
    rate_col, seed_col, count_col = temp_cols = [
        unique_column_name(documents, name) for name in required_cols
    ]
    rates = (
        _rates_with_best_seed(_document_sizes(documents), weighting, settings)
        .select("source", *required_cols)
        .toDF("source", *temp_cols)
    )
    copies = _sample_copy_count(F.col(rate_col), F.col(seed_col))
    copy_numbers = F.explode(
        F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int")))
    )
    return (
        join_groups(documents, rates, "source", count_col)
        .withColumn("copy_no", copy_numbers)
        .drop(*temp_cols)
    )
