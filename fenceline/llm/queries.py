"""Run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit

from fenceline.llm.encoding import Encoder
from fenceline.llm.exact_search import find_top_inner_products
from fenceline.llm.licenses import scan_licenses
from fenceline.llm.mixing import MixConfig, plan_mix
from fenceline.llm.near_duplicates import find_near_duplicate_groups
from fenceline.llm.nearest_neighbours import build_index, search_index
from fenceline.llm.packing import tokenize_and_chunk, pack_chunks
from fenceline.llm.perplexity import score_documents
from fenceline.llm.pitman_yor import fit_language_model
from fenceline.llm.tables import read_corpus_table, read_toxicity_grades, tokenizer_path
from fenceline.llm.token_counts import count_tokens, load_verified_vocabulary
from fenceline.llm.toxicity import fit_toxicity, score_toxicity
from fenceline.llm.web_archives import (
    payload_digest,
    read_indexes,
    read_records,
    resolve_revisits,
    write_packages,
)
from fenceline.runtime.scratch import Scratch

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
MIX_CONFIG = MixConfig(weights=(1, 2, 3), budget=1.0, max_epochs=3)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over the 512-token limit."""
    vocabulary = load_verified_vocabulary(
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, min_percent=80
    )


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, find the top 20 other vectors by quantized inner product."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20, scale=64
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return the position of each chunk."""
    return build_packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_layout(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack `docs_df`, replacing each chunk's token IDs with their checksum."""
    encoder = Encoder.from_file(
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    chunks_df = tokenize_and_chunk(docs_df, encoder, SEQUENCE_TOKENS)
    checksummed_df = chunks_df.selectExpr(
        "doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"
    )
    return pack_chunks(checksummed_df, SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on an 80% split. Null IDs are never held out."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(CAST(string(doc_id) AS binary)) % 5 <=> 1")
    model = fit_language_model(docs_df.filter(~is_held_out))
    train_tokens = lit(model.summary.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs_df).select("doc_id", "license", "dice", "licenses")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix whose source weights cycle through 1, 2, 3."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, find 10 approximate nearest neighbours by graph search, with distance as the score."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    neighbours_df = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and severity with a model trained on the labelled documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs_df, read_toxicity_grades(spark, data_dir))
    return score_toxicity(docs_df, model).select(
        "doc_id", "toxic", "toxic_probability", "severity", "grade"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the pages to `folder` (default: shared scratch storage), then read back and summarize each record."""
    packages = write_packages(
        read_corpus_table(spark, data_dir, "pages"), folder or Scratch(spark).path
    )
    records_df = read_records(read_indexes(packages)).select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
    )
    return resolve_revisits(
        records_df, inherited=["payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )
