"""Read corpus tables, each a Parquet file or directory named `<table>.parquet`, and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from fenceline.runtime.files import escape_glob

TABLE_TYPES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table's columns listed in `TABLE_TYPES` and cast them to the declared types."""
    df = spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))
    return df.selectExpr(
        *(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in TABLE_TYPES[table].items()
        )
    )


def read_toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels as `doc_id` and `grade` columns."""
    return read_corpus_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "grade"
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)
