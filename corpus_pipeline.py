"""Prepare training sequences from raw documents: toxicity filtering, near-deduplication, source mixing and packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus tables.
Every stage except the last returns rows of `docs` with their columns unchanged. See the operator docstrings
for how nulls, empty texts and duplicate rows are handled. Empty input produces empty output in every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from fenceline.llm.mixing import mix_documents
from fenceline.llm.near_duplicates import drop_near_duplicates
from fenceline.llm.queries import MIX_CONFIG, build_packing_layout
from fenceline.llm.tables import read_corpus_table, read_toxicity_grades
from fenceline.llm.toxicity import drop_toxic, fit_toxicity
from fenceline.runtime.scratch import Scratch, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labelled data in `sf_dir`. Null and empty texts are kept."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_toxicity_grades(spark, sf_dir),
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Texts with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears once for each time it is sampled."""
    return mix_documents(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4096-token sequences and return one row per document segment."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
