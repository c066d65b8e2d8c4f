"""Detect license texts and notices by word-bigram Dice similarity, using only native Spark expressions.

A license may be a whole document or a small part of one, so the candidate passages are the full text,
each paragraph, line and sentence, and each run of lines or sentences made up mostly of template
vocabulary. A multi-sentence license may also adjoin other text without punctuation, so any contiguous
span of vocabulary words long enough to contain one is also a candidate.

Two lossless bounds prune nearly all comparisons. If two bigram sets have a Dice coefficient of at
least t, then

- the smaller is at least t / (2 - t) times the size of the larger, which filters templates by size, and
- their overlap is at least that fraction of either set, so a passage needs that many vocabulary words.

Templates are embedded in the query plan as literals, so the scan is one projection with no join or shuffle.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fenceline.llm.license_templates import standard_templates

MAX_TEMPLATE_CHARACTERS = 2**23

_TEMPLATE_GROUPS_TYPE = "array<struct<size: int, templates: array<struct<license: string, bigrams: array<string>>>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add `licenses` (the best match per passage of `text`) and the top match's `license` and `dice` score.

    `templates` holds (license name, text) pairs; a license may have several. Matching ignores case,
    punctuation and comment markers, and treats "licence" and "license" as the same word.
    `licenses` is sorted by descending Dice coefficient. All ties are broken by ascending license name.

    If no match reaches `min_dice`, as with null or empty text, `licenses` is empty and the other two
    columns are null. Returns one row per input row, including duplicates. Other columns pass through,
    nulls included, unless they share a name with one of the three output columns.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    templates = standard_templates() if templates is None else templates
    template_groups, vocabulary = _prepare_templates(docs.sparkSession, templates)
    # Subtract an epsilon so that rounding errors cannot tighten the bounds.
    min_ratio = min_dice / (2 - min_dice) - 1e-9

    def count_in_vocab(words: Column) -> Column:
        return F.size(F.filter(words, lambda word: word.isin(vocabulary)))

    def is_candidate(words: Column) -> Column:
        # Each shared bigram starts with a vocabulary word, and all but one of the distinct words start a bigram.
        return count_in_vocab(words) >= greatest(
            min_ratio * (F.size(array_distinct(words)) - 1), lit(2)
        )

    def find_best_match(bigrams: Column) -> Column:
        size = F.size(bigrams)
        eligible = F.filter(
            template_groups,
            lambda group: group["size"].between(min_ratio * size, size / min_ratio),
        )
        matches = transform(
            flatten(eligible["templates"]),
            lambda template: _score_template(bigrams, template),
        )
        return array_min(matches)

    def extract_passages(text: Column) -> Column:
        return array_union(
            _split_passages(text, count_in_vocab),
            _find_candidate_spans(text, templates, vocabulary),
        )

    passages = _let(_normalize(col("text")), extract_passages)
    candidates = F.filter(transform(passages, _split_words), is_candidate)
    best_per_passage = transform(
        transform(candidates, _extract_bigrams), find_best_match
    )
    matches = F.filter(best_per_passage, lambda match: -match["cost"] >= min_dice)
    # Use explode to evaluate the matches once; a projection would be inlined into each use and downstream filter.
    scanned = docs.select(
        struct("*").alias("row"), explode(array(sort_array(matches))).alias("matches")
    )
    best_match = get("matches", 0)
    row = (
        col("row")
        .withField("license", best_match["license"])
        .withField("dice", -best_match["cost"])
    )
    return scanned.select(
        row.withField("licenses", array_distinct("matches.license")).alias("row")
    ).select("row.*")


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[Column, list[str]]:
    """Normalize templates in Spark like documents; return their bigram sets grouped by size, and the vocabulary."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates are sent to every task and may have {MAX_TEMPLATE_CHARACTERS} characters"
        )
    pairs = spark.range(0, 1, 1, 1).select(
        explode(_json_literal(templates, "array<array<string>>")).alias("pair")
    )
    bigrams_df = pairs.select(
        col("pair")[0], _let(_split_words(_normalize(col("pair")[1])), _extract_bigrams)
    )
    by_size, vocabulary = defaultdict(list), set()
    for name, bigrams in bigrams_df.collect():
        by_size[len(bigrams)].append({"license": name, "bigrams": bigrams})
        vocabulary.update(" ".join(bigrams).split())
    template_groups = [
        {"size": size, "templates": group} for size, group in by_size.items() if size
    ]
    return _json_literal(template_groups, _TEMPLATE_GROUPS_TYPE), sorted(vocabulary)


def _normalize(text: Column) -> Column:
    """Normalize text to lowercase words and spaces, keeping newlines and marking sentence boundaries with tabs."""
    text = replace(lower(coalesce(text, lit(""))), lit("\t"), lit(" "))
    for variant, replacement in (
        ("licence", "license"),
        ("https:", "http:"),
        ("&", " and "),
        (". ", "\t"),
    ):
        text = replace(text, lit(variant), lit(replacement))
    return regexp_replace(text, r"[^a-z \n\t\p{L}\p{N}]+", " ")


def _split_passages(text: Column, count_in_vocab: Callable[[Column], Column]) -> Column:
    def is_mostly_in_vocab(segment: Column) -> Column:
        return _let(
            _split_words(segment),
            lambda words: 3 * count_in_vocab(words) >= 2 * F.size(words),
        )

    def append_merged_runs(segments: Column, sep: str) -> Column:
        masked = transform(
            segments,
            lambda segment: when(is_mostly_in_vocab(segment), segment).otherwise("|"),
        )
        return concat(segments, split(array_join(masked, sep), rf"{sep}?\|{sep}?"))

    lines = _let(split(text, "\n"), lambda segments: append_merged_runs(segments, "\n"))
    sentences = _let(
        split(text, r"[\n\t]"), lambda segments: append_merged_runs(segments, "\t")
    )
    return concat(array(text), split(text, r"\n[ \t]*\n"), lines, sentences)


def _find_candidate_spans(
    text: Column, templates: Sequence[tuple[str, str]], vocabulary: list[str]
) -> Column:
    """Return contiguous spans of vocabulary words long enough to contain a multi-sentence template."""
    lengths = [
        len(re.findall(r"[^\W_]+", template))
        for _, template in templates
        if re.search(r"\.\s+\S", template)
    ]
    if not lengths:
        return array().cast("array<string>")
    masked = transform(
        _split_words(text),
        lambda word: when(word.isin(vocabulary), word).otherwise("|"),
    )
    # Filtering by character length drops nearly all spans before they are tokenized again.
    spans = F.filter(
        split(array_join(masked, " "), r"\|[| ]*"),
        lambda span: length(span) >= min(lengths),
    )
    return F.filter(spans, lambda span: F.size(_split_words(span)) >= min(lengths))


def _split_words(passage: Column) -> Column:
    single_line = replace(replace(passage, lit("\n"), lit(" ")), lit("\t"), lit(" "))
    return array_remove(split(single_line, " "), "")


def _extract_bigrams(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(F.size(words) - 1, lit(0)))
    return array_distinct(
        transform(first_words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    )


def _score_template(bigrams: Column, template: Column) -> Column:
    """Return a (negated Dice coefficient, license) struct, so that the best match sorts first."""
    overlap = F.size(array_intersect(bigrams, template["bigrams"]))
    dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
    return struct((-dice).alias("cost"), template["license"].alias("license"))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def _json_literal(value: object, sql_type: str) -> Column:
    return from_json(lit(json.dumps(value)), sql_type)
