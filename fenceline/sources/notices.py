"""Read and parse arrival notices, the JSON event notifications for uploads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from fenceline.runtime.files import escape_glob

NOTICE_TYPES = {"notice_id": "bigint", "received_at": "timestamp_ntz", "body": "string"}

# S3 event notification layout: the field that holds the entries, and the schema of an entry's object key.
_RECORDS_FIELD = "Records"
_ENTRY_TYPE = "s3 struct<object: struct<key: variant>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def stream_notice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream notices from a folder that contains one file per notice."""
    return spark.readStream.text(escape_glob(folder), wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS notice_id",
        "convert_timezone('UTC', _metadata.file_modification_time) AS received_at",
        "value AS body",
    )


def extract_object_keys(notices: DataFrame) -> DataFrame:
    """Explode each notice into one row per `object_key`. Keys are used as is, without URL decoding."""
    keys = _with_keys(notices).select(
        "notice_id", "received_at", explode_outer("keys").alias("object_key")
    )
    return keys.filter("object_key IS NOT NULL")


def find_malformed_notices(notices: DataFrame) -> DataFrame:
    """Return notices with no object keys, due to a null body, invalid JSON or an unexpected schema."""
    return _with_keys(notices).filter("keys IS NULL OR size(keys) = 0").drop("keys")


def _with_keys(notices: DataFrame) -> DataFrame:
    # The JSON parsers stop after the first value. To reject trailing content, append a sentinel and check
    # that it parses as the second array element. The sentinel is the body's own hash, which it cannot contain.
    sentinel = md5("body")
    elements = from_json(
        concat(lit("["), "body", lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    body = when(get(elements, 1) == sentinel, col("body"))
    parsed_keys = coalesce(_parse_keys(body), _parse_keys_with_duplicate_fields(body))
    string_keys = F.filter(
        parsed_keys, lambda key: schema_of_variant(key) == "STRING"
    ).cast("array<string>")
    return notices.withColumn("keys", array_remove(string_keys, ""))


def _parse_keys(body: Column) -> Column:
    """Parse object keys as variants, so that an entry with an unexpected schema does not invalidate the rest."""
    entries = try_variant_get(
        try_parse_json(body), f"$.{_RECORDS_FIELD}", "array<variant>"
    )
    return transform(
        entries, lambda entry: try_variant_get(entry, "$.s3.object.key", "variant")
    )


def _parse_keys_with_duplicate_fields(body: Column) -> Column:
    """Parse object keys from a body with duplicate field names, which is valid JSON but not a valid variant."""
    entries = from_json(body, f"{_RECORDS_FIELD} array<string>")[_RECORDS_FIELD]
    return transform(
        entries, lambda entry: from_json(entry, _ENTRY_TYPE)["s3"]["object"]["key"]
    )
