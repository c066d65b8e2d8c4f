"""Grade document toxicity using ordinal regression on word and word stem features.

Feature selection runs in Spark and keeps terms that are significantly more common in documents
labelled toxic than in clean ones. The model is fitted on a bounded sample of examples. Weights are
non-negative, so padding abusive content with harmless text cannot lower its score. Scoring is a
single projection of native Spark expressions over the full text.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    from_json,
    get,
    lit,
    ln,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fenceline.llm.lookups import broadcast_if_small
from fenceline.llm.ordinal import fit_ordinal
from fenceline.llm.tasks import workspace
from fenceline.runtime.scratch import Scratch

STEM_LENGTHS = (4, 5, 6)
# Minimum likelihood-ratio statistic for selecting a term. About 1 in 10,000 terms reaches it by chance.
MIN_EVIDENCE = 15.0
# L1 and L2 penalties for a term at exactly MIN_EVIDENCE. They shrink as the statistic grows, so that a term
# that fits a few examples by chance cannot take weight from a well-supported one.
LASSO, RIDGE = 0.3, 0.1

# A text's terms are its words (suffixed with ".") and their prefixes (stems). A stem shared by several
# distinct words adds another term suffixed with "+", since a single matching word may be a coincidence.
_MULTIPLE_MARKER = "+"
_WORDS = (
    r"array_distinct(regexp_extract_all(lower(nvl(text, '')), r'[a-z\p{L}\p{M}]+', 0))"
)
_STEMS = ", ".join(
    f"if(length(word) >= {length}, substr(word, 1, {length}), NULL)"
    for length in STEM_LENGTHS
)
_WORDS_AND_STEMS = f"flatten(transform({_WORDS}, word -> array(word || '.', {_STEMS})))"
_MARKER_SHARE = 0.95


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model with term `weights`, ascending `grades` (0 is clean) and `thresholds` between grades."""

    weights: dict[str, float]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    num_levels: int = 3,
    max_examples: int = 20_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a toxicity model on up to `max_examples` documents labelled in `labels_df` (`doc_id`, `grade`).

    Grades are non-negative integers, where 0 is clean. If the labels are binary, toxic examples are
    ranked by their number of terms that almost never occur in clean examples, then binned into
    `num_levels` grades of roughly equal size. This is a heuristic for severity, not a human rating.

    Labels with a null ID or a null or negative grade are ignored. Examples are deduplicated by ID
    and by text, keeping the highest grade. Unless there are both clean and toxic examples, the
    returned model classifies everything as clean.
    """
    with workspace(docs_df.sparkSession) as scratch:
        examples_df = _build_training_examples(
            docs_df, labels_df, max_examples, scratch
        )
        num_toxic, num_clean = examples_df.agg(
            expr("count_if(grade > 0)"), expr("count_if(grade = 0)")
        ).first()
        if not (num_toxic and num_clean):
            return ToxicityModel({}, (0,), ())
        terms = _select_discriminative_terms(
            examples_df, num_toxic, num_clean, max_terms
        )
        features_col = transform(
            _filter_terms("terms", terms),
            lambda term: _map_literal(terms, range(len(terms)), "int")[term],
        )
        sample = (
            examples_df.select("digest", "grade", features_col.alias("features"))
            .toArrow()
            .sort_by("digest")
        )
    feature_lists = sample["features"].combine_chunks()
    grades = sample["grade"].to_numpy()
    row_indices = pc.list_parent_indices(feature_lists).to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()
    if grades.max() == 1:
        grades = _grade_by_intensity(row_indices, feature_indices, grades, num_levels)
    distinct_grades, ranks = np.unique(grades, return_inverse=True)
    penalty_scale = MIN_EVIDENCE / np.array(list(terms.values()))
    weights, thresholds = fit_ordinal(
        row_indices,
        feature_indices,
        ranks,
        len(terms),
        LASSO * penalty_scale,
        RIDGE * penalty_scale,
    )
    nonzero_weights = {
        term: weight
        for term, weight in zip(terms, weights.tolist(), strict=True)
        if weight > 0
    }
    return ToxicityModel(
        nonzero_weights, tuple(distinct_grades.tolist()), tuple(thresholds.tolist())
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, max_probability: float = 0.5
) -> DataFrame:
    """Add the columns `severity` (expected grade), `grade` (median grade), `toxic_probability` and `toxic`.

    `toxic` is true when the probability exceeds `max_probability`. Null or empty text has no terms
    and gets the model's lowest scores. Each input row produces one output row, including duplicates.
    Other columns pass through unchanged, including nulls, unless they share a name with an added column.
    """
    exceedance_probs = [
        _exceedance_probability(threshold) for threshold in model.thresholds
    ]
    grade_steps = list(
        zip(
            (higher - lower for lower, higher in pairwise(model.grades)),
            exceedance_probs,
            strict=True,
        )
    )
    scored_row = (
        col("row")
        .withField(
            "severity", sum((step * prob for step, prob in grade_steps), lit(0.0))
        )
        .withField(
            "grade",
            sum(
                (when(prob > 0.5, step).otherwise(0) for step, prob in grade_steps),
                lit(0),
            ),
        )
        .withField("toxic_probability", _toxic_probability(model))
        .withField("toxic", _toxic_probability(model) > max_probability)
    )
    return (
        _with_latent_score(docs_df, model)
        .select(scored_row.alias("row"))
        .select("row.*")
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, max_probability: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag as toxic, leaving all columns unchanged."""
    return (
        _with_latent_score(docs_df, model)
        .filter(_toxic_probability(model) <= max_probability)
        .select("row.*")
    )


def _build_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int, scratch: Scratch
) -> DataFrame:
    grades_df = (
        labels_df.filter("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    grades_df = grades_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    sampled_df = scratch.store(
        grades_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts_df = docs_df.selectExpr("doc_id", "nvl(text, '') AS text").join(
        broadcast_if_small(sampled_df), "doc_id"
    )
    deduped_by_id_df = texts_df.groupBy("doc_id", "grade").agg(
        F.max("text").alias("text")
    )
    deduped_by_text_df = deduped_by_id_df.groupBy("text").agg(
        F.max("grade").alias("grade")
    )
    # Term extraction is expensive relative to its input size, so prevent AQE from coalescing these partitions.
    repartitioned_df = deduped_by_text_df.repartition(
        docs_df.sparkSession.sparkContext.defaultParallelism
    )
    terms = _extract_terms(array_compact(expr(_WORDS_AND_STEMS)))
    return scratch.store(
        repartitioned_df.select(
            xxhash64("text").alias("digest"), "grade", terms.alias("terms")
        )
    )


def _extract_terms(words_and_stems: Column) -> Column:
    def mark_repeated_stems(terms: Column) -> Column:
        duplicates = F.filter(terms, lambda stem, index: stem == get(terms, index - 1))
        return array_union(
            terms,
            transform(duplicates, lambda stem: concat(stem, lit(_MULTIPLE_MARKER))),
        )

    # Bind the array to a lambda argument so that it is sorted once instead of once per element.
    return transform(array(sort_array(words_and_stems)), mark_repeated_stems)[0]


def _select_discriminative_terms(
    examples_df: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> dict[str, float]:
    """Select the most significant terms that are at least four times as common in toxic examples as in clean ones.

    Returns a mapping from each term to its likelihood-ratio statistic (Dunning, 1993).
    """
    term_counts = examples_df.select(explode("terms").alias("term"), "grade").groupBy(
        "term"
    )
    term_counts = term_counts.agg(
        expr("count_if(grade > 0) AS in_toxic"), expr("count_if(grade = 0) AS in_clean")
    )
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    unpooled_log_likelihood = _log_likelihood(in_toxic, num_toxic) + _log_likelihood(
        in_clean, num_clean
    )
    g_statistic = 2 * (
        unpooled_log_likelihood
        - _log_likelihood(in_toxic + in_clean, num_toxic + num_clean)
    )
    candidates_df = term_counts.filter(
        (in_toxic * num_clean >= 4 * in_clean * num_toxic)
        & (g_statistic >= MIN_EVIDENCE)
    )
    return dict(
        candidates_df.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select("term", g_statistic)
        .collect()
    )


def _log_likelihood(successes: Column, trials: int) -> Column:
    return sum(
        when(count > 0, count * ln(count / trials)).otherwise(0.0)
        for count in (successes, trials - successes)
    )


def _grade_by_intensity(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    is_toxic: np.ndarray,
    num_levels: int,
) -> np.ndarray:
    is_marker = np.bincount(
        feature_indices, is_toxic[row_indices]
    ) >= _MARKER_SHARE * np.bincount(feature_indices)
    marker_counts = np.bincount(row_indices, is_marker[feature_indices], len(is_toxic))
    bin_edges = np.quantile(
        marker_counts[is_toxic > 0], np.arange(1, num_levels) / num_levels
    )
    return is_toxic * (1 + np.searchsorted(np.unique(bin_edges), marker_counts))


def _with_latent_score(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    weights = _map_literal(model.weights, model.weights.values(), "double")
    matched_terms = _extract_terms(
        _filter_terms(
            _WORDS_AND_STEMS,
            sorted({term.removesuffix(_MULTIPLE_MARKER) for term in model.weights}),
        )
    )
    latent_score = aggregate(
        matched_terms,
        lit(0.0),
        lambda acc, term: acc + coalesce(weights[term], lit(0.0)),
    )
    # Use explode to evaluate the score once. Spark would inline a plain projection into every use and later filter.
    return docs_df.select(
        struct("*").alias("row"), explode(array(latent_score)).alias("latent")
    )


def _exceedance_probability(threshold: float) -> Column:
    return 1 / (1 + exp(threshold - col("latent")))


def _toxic_probability(model: ToxicityModel) -> Column:
    return (
        _exceedance_probability(model.thresholds[0]) if model.thresholds else lit(0.0)
    )


def _filter_terms(terms_sql: str, vocabulary: Iterable[str]) -> Column:
    """Keep only the terms in `vocabulary`. Unlike a map lookup, an IN list of literals is optimized to a hash set."""
    literals = (
        ", ".join(f"string(X'{term.encode().hex()}')" for term in vocabulary) or "NULL"
    )
    return expr(f"filter({terms_sql}, term -> term IN ({literals}))")


def _map_literal(
    terms: Iterable[str], values: Iterable[float], value_type: str
) -> Column:
    return from_json(
        lit(json.dumps(dict(zip(terms, values, strict=True)))),
        f"map<string, {value_type}>",
    )
