"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is first filled with full epochs. For the remainder, each document gets an
exponentially distributed sampling key with its quality as the rate. Documents are selected in key
order as long as that brings the cumulative word count closer to the target. Documents are never
truncated, so a source misses its target by at most half a document.

Only keys and sizes are sorted. They yield one cutoff per source, which is then applied to the rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    ln,
    md5,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fenceline.functions.numbers import total
from fenceline.llm.lookups import join_skewed_lookup
from fenceline.llm.prefix_sums import with_exclusive_prefix_sum
from fenceline.llm.tasks import workspace
from fenceline.llm.words import word_count
from fenceline.runtime.scratch import Scratch, materialize

MIN_QUALITY = 1e-6

_SAMPLING_ORDER = ("key", "fingerprint", "row_number")


def letter_share() -> Column:
    """Return a simple quality score: the fraction of characters in `text` that are letters or whitespace."""
    return 1 - try_divide(regexp_count("text", lit(r"[^\p{L}\p{M}\s]")), length("text"))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    cyclically to the sources in code point order, nulls last. A total of `budget` times the corpus word
    count is allocated by weight. Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources. `quality` returns an expression over a document's
    columns; null, NaN and values below `MIN_QUALITY` are treated as `MIN_QUALITY`.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    quality: Callable[[], Column] = letter_share
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` for each row of `docs`.

    Sizes are word counts, and `taken` is `copies` times `size`. Null or empty text has size 0, and a
    source with no words gets no copies. A null source is treated as a separate source. Every row counts,
    including duplicates and rows with a null id. The result is independent of row order and
    partitioning. Other columns are ignored, and empty input produces empty output.
    """
    plan = _sample_documents(docs, struct("doc_id"), config)
    return plan.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of `docs`, with all columns unchanged, as many times as `plan_mix` specifies."""
    plan = _sample_documents(docs, struct("*"), config)
    return plan.selectExpr("row", "explode(array_repeat(true, int(copies)))").select(
        "row.*"
    )


def _sample_documents(docs: DataFrame, payload: Column, config: MixConfig) -> DataFrame:
    # Row numbers only break ties between duplicate rows. Materialize them so they are stable across task retries.
    materialized = materialize(
        docs.select(
            payload.alias("row"),
            col("source").cast("string").alias("source"),
            word_count(col("text")).alias("size"),
            greatest(
                nanvl(config.quality().cast("double"), lit(0.0)), lit(MIN_QUALITY)
            ).alias("quality"),
            xxhash64(lit(config.seed), "doc_id", "text").alias("fingerprint"),
            monotonically_increasing_id().alias("row_number"),
        )
    )
    uniform = (shiftrightunsigned("fingerprint", 12) + 0.5) / 2**52
    source_key = coalesce(md5("source"), lit(""))
    keyed_docs = materialized.withColumns(
        {"source_key": source_key, "key": -ln(uniform) / col("quality")}
    )
    with workspace(docs.sparkSession) as scratch:
        sources = _compute_source_budgets(keyed_docs, config, scratch)
        sources = materialize(
            sources.join(
                _compute_sampling_cutoffs(keyed_docs, sources, scratch),
                "source_key",
                "left",
            )
        )
    extra_copy = when(struct(*_SAMPLING_ORDER) <= col("cutoff"), 1).otherwise(0)
    return join_skewed_lookup(
        keyed_docs, sources, "source_key", ["row_number"]
    ).withColumn("copies", col("epochs") + extra_copy)


def _compute_source_budgets(
    docs: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Compute each source's `target` and split it into full `epochs` and a remainder in words (`rest`)."""
    sizes = docs.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("count")
    )
    sources = scratch.store(
        _with_weights(scratch.store(sizes), config.weights, scratch)
    )
    return (
        sources.withColumn("target", _compute_target_size(sources, config))
        .withColumn("epochs", expr("nvl(floor(try_divide(target, source_size)), 0)"))
        .withColumn("rest", expr("target - epochs * source_size"))
    )


def _compute_sampling_cutoffs(
    docs: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute each source's `cutoff`: the sort key of the last document sampled to fill its remainder."""
    sampling_keys = docs.select("source_key", *_SAMPLING_ORDER, "size")
    prefix_sums = with_exclusive_prefix_sum(
        sampling_keys, "source_key", _SAMPLING_ORDER, "size", scratch
    )
    sampled = join_skewed_lookup(
        prefix_sums, sources, "source_key", ["row_number"]
    ).filter("sum_before + size / 2 < rest")
    return sampled.groupBy("source_key").agg(
        F.max(struct(*_SAMPLING_ORDER)).alias("cutoff")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping | Sequence, scratch: Scratch
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        weight = coalesce(*weight_exprs, lit(0))
    else:
        rank_input = sources.withColumns(
            {"all": lit(0), "one": lit(1), "is_null": isnull("source")}
        )
        sources = with_exclusive_prefix_sum(
            rank_input, "all", ["is_null", "source"], "one", scratch
        )
        weight = get(
            lit([float(value) for value in weights]),
            (col("sum_before") % len(weights)).cast("int"),
        )
    return sources.select(
        "source_key", "source_size", "count", weight.cast("double").alias("weight")
    )


def _compute_target_size(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate the budget by water-filling: raise the words per unit weight until no more sources hit their cap."""
    weight = col("weight")
    cap = config.max_epochs * col("source_size")
    word_budget = config.budget * sources.agg(total(col("source_size"))).first()[0]
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * weight > cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            total(when(is_capped, cap)),
            total(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(words_per_weight * weight, cap.cast("double"))
        words_per_weight = (word_budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped
