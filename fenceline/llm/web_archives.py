"""Write and read web archives packaged as ZIP files, in the WACZ layout.

A package holds WARC files under `archive/`, stored without ZIP compression, and CDXJ indexes under
`indexes/`. Each record is therefore a byte range of the package and can be read without extraction.
Reading takes two steps: `read_indexes` parses ZIP directories and indexes into a filterable DataFrame
of byte ranges, and `read_records` fetches those ranges, splitting large packages across tasks.
"""

import hashlib
import json
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    count,
    first,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    to_json,
    transform,
    translate,
)

from fenceline.llm import warc_records
from fenceline.llm.lookups import join_skewed_lookup
from fenceline.llm.tasks import Batches, map_batches
from fenceline.llm.words import to_utf8_bytes
from fenceline.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    read_data_offset,
    iter_member_lines,
    read_directory,
    read_range,
)
from fenceline.operators.frames import union_all
from fenceline.operators.joins import join_summary
from fenceline.runtime.files import HadoopPath, escape_glob, build_writer
from fenceline.runtime.scratch import materialize
from fenceline.runtime.session import SHUFFLE_PARTITIONS
from fenceline.sources.folder_tasks import open_root

PACKAGE_BYTES = 2**30
PACKAGE_RECORDS = 100_000
STRIPE_BYTES = 2**22

_MAX_READ_GAP_BYTES = 2**16
_ROWS_PER_BATCH = 128
_WARC_NAME = "data.warc.gz"
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_PACKAGES_SCHEMA = pa.schema(
    {"package": pa.string(), "records": pa.int64(), "size_bytes": pa.int64()}
)
_ENTRIES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("package", "url", "mime", "digest"), pa.string()),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(
            ("record_id", "record_type", "url", "date", "refers_to", "http_headers"),
            pa.string(),
        ),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32. Every ten hex digits map to eight Base32 digits."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive each row of `pages` (`page_id`, `url`, `html`); return `package`, `records` and `size_bytes`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is written
    as a response record and the others as revisit records. Null html becomes an empty payload, a null
    or empty URL becomes `about:blank`, and a null ID ranks lowest. Ties between URLs are broken by hash.
    Duplicate rows produce duplicate records. Other columns are ignored; empty input writes no package.

    The result is also written to `manifest` in the folder, which must not already exist. The manifest
    is the authoritative list of packages, since failed tasks may leave orphaned files behind.
    """
    spark = pages.sparkSession
    payload = to_utf8_bytes(col("html"))
    uri = HadoopPath(spark, folder).uri()
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        col("url").cast("string").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        payload_digest(payload).alias("payload_digest"),
    ).withColumn("record_id", _record_id("page_id", "url", "payload_digest"))

    original_id = F.max(struct("page_id", "record_id"))["record_id"].alias("original")
    by_digest = records.filter(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    duplicates = materialize(
        by_digest.agg(original_id, count("*").alias("count")).filter("count > 1")
    )
    records = join_skewed_lookup(
        records, duplicates, "payload_digest", ["record_id"], "left"
    )
    records = records.withColumn("refers_to", nullif("original", "record_id"))
    packages = map_batches(
        records,
        partial(_write_partition, uri, date, PACKAGE_BYTES, PACKAGE_RECORDS),
        _PACKAGES_SCHEMA,
    )
    build_writer(packages).parquet(f"{uri}/manifest")
    return spark.read.schema(packages.schema).parquet(escape_glob(f"{uri}/manifest"))


def read_indexes(packages: DataFrame) -> DataFrame:
    """Read the index of each distinct non-null `package` URI: `url`, `mime`, `digest`, `offset` and `length`.

    Offsets are relative to the start of the package. To avoid silent data loss, the job fails with the
    package's name if it is corrupt or its WARC files are ZIP-compressed or have no index.
    """
    distinct_packages = (
        packages.select("package")
        .dropna()
        .repartition(_task_count(packages), "package")
        .distinct()
    )
    return map_batches(distinct_packages, _list_entries, _ENTRIES_SCHEMA)


def read_records(entries: DataFrame) -> DataFrame:
    """Read the record for each index entry: WARC fields, `http_headers` and `payload` (null for revisits).

    Reads are partitioned by package and stripe, and nearby records are coalesced into one range read.
    Payloads are returned as archived, without decoding any HTTP encoding.
    """
    ranges = entries.selectExpr(
        "package", "offset", "length", f"offset div {STRIPE_BYTES} AS stripe"
    )
    stripes = ranges.repartition(
        _task_count(entries), "package", "stripe"
    ).sortWithinPartitions("package", "offset")
    return map_batches(stripes, _fetch_records, _RECORDS_SCHEMA)


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `inherited` columns and `original_page_id` from the record it refers to.

    These columns are null if that record is missing from `records`. Hot join keys are salted.
    """
    records = materialize(records)
    revisits = records.filter("refers_to IS NOT NULL").drop(*inherited)
    revisit_counts = revisits.groupBy("refers_to").count()
    originals = records.groupBy(col("record_id").alias("refers_to")).agg(
        F.min("page_id").alias("original_page_id"),
        *(first(name).alias(name) for name in inherited),
    )
    referenced_originals = originals.join(revisit_counts, "refers_to")
    resolved = join_summary(
        revisits, referenced_originals, ["refers_to"], "left", spread_by=["record_id"]
    )
    return union_all([records.filter("refers_to IS NULL"), resolved.drop("count")])


def _record_id(*columns: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference a record written by another task."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _task_count(rows: DataFrame) -> int:
    """Return a fixed partition count, since AQE sees only the small rows and not the files they reference."""
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _to_record_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _write_partition(
    uri: str, date: str, max_bytes: int, max_records: int, batches: Batches
) -> Batches:
    pages = _iter_rows(batches)
    for first_page in pages:
        name = f"{uuid4().hex}.wacz"
        with open_root(uri).open_output_stream(
            name, compression=None, buffer_size=STRIPE_BYTES
        ) as file:
            with zipfile.ZipFile(file, "w") as package:
                record_count = _fill_package(
                    package,
                    islice(chain([first_page], pages), max_records),
                    date,
                    max_bytes,
                )
            size = file.tell()
        yield pa.record_batch(
            [[f"{uri}/{name}"], [record_count], [size]], schema=_PACKAGES_SCHEMA
        )


def _fill_package(
    package: zipfile.ZipFile, pages: Iterator[dict], date: str, max_bytes: int
) -> int:
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}]
    size, checksum = 0, hashlib.sha256()
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as archive:
        for page in pages:
            page["url"] = warc_records.encode_target_uri(page["url"])
            record = warc_records.format_record(page, date)
            archive.write(record)
            checksum.update(record)
            index_lines.append(
                warc_records.format_index_line(
                    page, date, _WARC_NAME, size, len(record)
                )
            )
            page_entries.append({"url": page["url"], "ts": date})
            if (size := size + len(record)) >= max_bytes:
                break
    resources = [
        _build_resource_descriptor(f"archive/{_WARC_NAME}", checksum.hexdigest(), size)
    ]
    text_files = {
        "indexes/index.cdxj": sorted(index_lines),
        "pages/pages.jsonl": (f"{json.dumps(entry)}\n" for entry in page_entries),
    }
    for path, lines in text_files.items():
        content = "".join(lines).encode()
        package.writestr(path, content, zipfile.ZIP_DEFLATED)
        resources.append(
            _build_resource_descriptor(
                path, hashlib.sha256(content).hexdigest(), len(content)
            )
        )
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _build_resource_descriptor(path: str, checksum: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{checksum}",
        "bytes": size,
    }


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    folder, _, name = package.rpartition("/")
    with open_root(folder).open_input_file(name) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise CorruptArchiveError(f"{package}: {error}") from error


def _list_entries(batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        with _open_package(row["package"]) as file:
            yield from _to_record_batches(
                ({**entry, **row} for entry in _read_package_entries(file)),
                _ENTRIES_SCHEMA,
            )


def _read_package_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = [
        member for member in read_directory(file) if not member.name.endswith("/")
    ]
    archives = {
        member.name: member for member in members if member.name.startswith("archive/")
    }
    indexes = [member for member in members if _INDEX_NAME.fullmatch(member.name)]
    if not indexes or any(member.method != STORED for member in archives.values()):
        raise CorruptArchiveError(
            "a package needs an index, and WARC files that are stored without ZIP compression"
        )
    data_offsets = {
        name: read_data_offset(file, member) for name, member in archives.items()
    }
    lines = chain.from_iterable(iter_member_lines(file, index) for index in indexes)
    for entry in filter(None, map(warc_records.parse_index_line, lines)):
        name, offset, length = (
            f"archive/{entry['filename']}",
            int(entry["offset"]),
            int(entry["length"]),
        )
        if name not in archives or not 0 <= offset <= archives[name].size - length:
            raise CorruptArchiveError(f"the index points outside {name}")
        yield {**entry, "offset": data_offsets[name] + offset, "length": length}


def _fetch_records(batches: Batches) -> Batches:
    for package, entries in groupby(_iter_rows(batches), itemgetter("package")):
        with _open_package(package) as file:
            for spans in _coalesce_ranges(entries):
                start = spans[0].start
                data = read_range(file, start, max(span.stop for span in spans) - start)
                records = (
                    warc_records.parse_record(
                        data[span.start - start : span.stop - start]
                    )
                    for span in spans
                )
                yield from _to_record_batches(records, _RECORDS_SCHEMA)


def _coalesce_ranges(entries: Iterator[dict]) -> Iterator[list[range]]:
    for _, stripe_entries in groupby(entries, itemgetter("stripe")):
        spans = []
        for entry in stripe_entries:
            if spans and entry["offset"] - spans[-1].stop > _MAX_READ_GAP_BYTES:
                yield spans
                spans = []
            spans.append(range(entry["offset"], entry["offset"] + entry["length"]))
        yield spans
