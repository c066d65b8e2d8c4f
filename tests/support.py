"""Test helpers for building small input tables and comparing results."""

import csv
import io
import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fenceline.operators.normalize import to_typed_log
from fenceline.schemas import FIREWALL, VPC_FLOW, VPN, to_ddl
from fenceline.sources.tables import TABLE_TYPES
from fenceline.sql_text import statement

NOON = datetime(2025, 3, 4, 12)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# One complete record per source. All names and addresses in the tests are synthetic.
DEFAULT_RECORDS = {
    FIREWALL: "2025-03-04 12:00:00,fw-1,ALLOW,192.0.2.1,10.0.0.1,5000,443,TCP,10,20,1.5,low,dmz-policy,US,DE",
    VPN: "2025-03-04 12:00:00,fw-1,AUTH_FAIL,ada,192.0.2.1,vpn-gw-01,password,0,0,fail,timeout",
    VPC_FLOW: "2025-03-04 12:00:00,007,eni-1,10.0.0.2,10.0.0.1,5000,443,6,3,100,ACCEPT,OK",
}


def timestamp_at(seconds, start=NOON):
    """Return the ISO 8601 timestamp `seconds` after `start`."""
    return (start + timedelta(seconds=seconds)).isoformat()


def make_records(source, *row_overrides, **shared_overrides):
    """Build one row per dict of overrides from the source's default record, with `row_num` starting at 1."""
    defaults = dict(zip(source.fields, DEFAULT_RECORDS[source].split(","), strict=True))
    file_metadata = {
        "file_key": f"raw/{source.name}/a.csv",
        "uploaded_at": NOON + timedelta(days=1),
    }
    return [
        {**file_metadata, "row_num": n, **defaults, **shared_overrides, **overrides}
        for n, overrides in enumerate(row_overrides, start=1)
    ]


def make_csv(source, *row_overrides, header=None):
    """Build the contents of a raw CSV file with one record per dict of overrides."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header or source.fields, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(make_records(source, *row_overrides))
    return buffer.getvalue()


def make_upload(upload_id, object_key, content, hour=0):
    """Build a row for the uploads table."""
    uploaded_at = NOON + timedelta(hours=hour)
    return {
        "upload_id": upload_id,
        "object_key": object_key,
        "uploaded_at": uploaded_at,
        "content": content,
    }


def make_notice_body(*keys):
    """Build the JSON body of an S3 event notification for the given object keys."""
    return json.dumps({"Records": [{"s3": {"object": {"key": key}}} for key in keys]})


def make_arrow_table(column_types, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in column_types.items()}
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(spark, rows, **column_types):
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(
        make_arrow_table(column_types, rows), to_ddl(column_types)
    )


def make_table_df(spark, table, rows):
    return make_df(spark, rows, **TABLE_TYPES[table])


def make_log_df(spark, source, *row_overrides, **shared_overrides):
    """Create a typed log DataFrame from the rows built by `make_records`."""
    return to_typed_log(
        make_table_df(
            spark,
            source.record_table,
            make_records(source, *row_overrides, **shared_overrides),
        ),
        source,
    )


def append_part_file(data_dir, table, rows):
    """Atomically add a Parquet part file to a table's directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLE_TYPES[table], rows), table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir, **rows_by_table):
    """Write every table to `data_dir`; omitted tables are written with no rows."""
    for table in TABLE_TYPES:
        append_part_file(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_rows(df, *columns):
    return sorted(collect_rows(df, *columns), key=_sort_key)


def uri_to_path(uri):
    """Convert a `file:` URI to a local path."""
    return Path(str(uri).removeprefix("file:"))


@contextmanager
def session_settings(spark, settings):
    """Temporarily override config settings on the shared SparkSession."""
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false", **settings}
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_data_files(directory):
    """Map each part file under `directory` to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in uri_to_path(directory).rglob("part-*")
    }


def run_duckdb_sql(data_dir, sql):
    """Run SQL in DuckDB on the tables in `data_dir`; return the result's Spark-style dtypes and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        types = [
            SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def query_named_statement(data_dir, name, sql):
    """Run `sql` in DuckDB with the library's named SQL statement as the CTE `t`, and return the rows."""
    return run_duckdb_sql(data_dir, f"WITH t AS ({statement(name)}) {sql}")[1]


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that column names, types and rows match the DuckDB result, ignoring `_processed_at`."""
    df = df.drop("_processed_at")
    column_types, expected = run_duckdb_sql(data_dir, sql)
    assert df.dtypes == column_types
    assert_same_rows(collect_rows(df), expected, ordered)


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _same_value(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row):
    return [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row
    ]
