"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. A single scan computes each document's MinHash signature and a fingerprint of its shingle set.
   Identical sets are deduplicated and represented by their smallest id in later steps.
2. The LSH forest generates candidate edges. Each connected component is a candidate cluster (`family`).
3. Documents in each cluster are compared on their full shingle sets, so every edge is verified and no
   match within a cluster is missed. Only these documents' texts are shuffled.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, sha2, struct, to_json, when
from xxhash import xxh3_128_digest

from fenceline.llm import lsh_forest
from fenceline.llm.components import find_connected_components
from fenceline.llm.families import find_verified_edges, split_large_clusters
from fenceline.llm.lookups import join_skewed_lookup, broadcast_if_small
from fenceline.llm.shingles import shingle_set
from fenceline.llm.tasks import Batches, map_batches, workspace
from fenceline.llm.words import iter_values, select_id_and_bytes
from fenceline.runtime.scratch import Scratch, materialize

_SIGNATURES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.binary(),
    }
)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Documents are linked if the Jaccard similarity of their shingles is at least `min_percent` percent.
    `component_id` is the smallest id in the connected component, and that document is kept. The LSH
    forest is tuned for thresholds of 80 and above; at 70 it misses about one edge in 700.

    Text with fewer than `shingle_words` words is a single shingle. Text that is null or has no words
    has no shingles and is never linked. Rows with the same id are treated as one document, linked
    through any of their texts. A row with a null id is never linked, has a null component and is kept.
    Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive and min_percent between 1 and 100"
        )
    texts = select_id_and_bytes(docs)
    with workspace(docs.sparkSession) as scratch:
        signatures = scratch.store(
            map_batches(
                texts, partial(_compute_signatures, shingle_words), _SIGNATURES_SCHEMA
            )
        )
        eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        min_aggs = [
            F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature")
        ]
        unique_sets = scratch.store(
            eligible.groupBy("fingerprint").agg(*min_aggs, count("*").alias("count"))
        )

        candidates = scratch.store(
            lsh_forest.find_candidate_edges(
                unique_sets.drop("fingerprint", "count"), min_percent / 100
            )
        )
        members = split_large_clusters(
            _build_candidate_clusters(texts, candidates, scratch),
            shingle_words,
            min_percent,
            scratch,
        )
        near_edges = find_verified_edges(members, shingle_words, min_percent, scratch)

        duplicate_sets = scratch.store(
            unique_sets.filter("count > 1").selectExpr(
                "fingerprint", "doc_id AS dst", "count"
            )
        )
        exact_edges = join_skewed_lookup(
            eligible, duplicate_sets, "fingerprint", ["doc_id"]
        ).selectExpr("doc_id AS src", "dst")
        components = find_connected_components(
            near_edges.union(exact_edges), scratch
        ).withColumnRenamed("node", "doc_id")
        groups = signatures.join(
            broadcast_if_small(components), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "nvl(leader, doc_id) AS component_id",
            "nvl(leader = doc_id, true) AS kept",
        )
        return materialize(groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one row of `docs` per group from `find_near_duplicate_groups`, with all columns unchanged.

    If several rows share the kept id, the one that sorts first is retained. Rows with a null id are
    deduplicated by exact text.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, min_percent)
    duplicate_ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (count > 1 OR NOT kept)")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows = rows.join(
        broadcast_if_small(materialize(duplicate_ids.drop("count"))), "doc_id", "left"
    )
    passthrough = rows.filter("doc_id IS NOT NULL AND kept IS NULL").select("row")
    fallback_key = when(col("doc_id").isNull(), sha2("row.text", 256))
    deduplicated = rows.filter("doc_id IS NULL OR kept").groupBy("doc_id", fallback_key)
    deduplicated = deduplicated.agg(min_by("row", to_json("row")).alias("row")).select(
        "row"
    )
    return passthrough.union(deduplicated).select("row.*")


def _compute_signatures(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        sizes, fingerprints, signatures = [], [], []
        for text in iter_values(batch["text"]):
            shingles = shingle_set(text, shingle_words)
            sizes.append(len(shingles))
            fingerprints.append(xxh3_128_digest(shingles))
            signatures.append(lsh_forest.signature(shingles))
        yield pa.record_batch(
            [batch["doc_id"], sizes, fingerprints, signatures],
            schema=_SIGNATURES_SCHEMA,
        )


def _build_candidate_clusters(
    texts: DataFrame, candidates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return `doc_id`, `text`, `family` (the cluster id) and `votes` for each document with a candidate edge."""
    clusters = find_connected_components(candidates, scratch).toDF("doc_id", "family")
    votes = (
        candidates.filter("votes > 0")
        .groupBy(col("src").alias("doc_id"))
        .agg(F.sum("votes").alias("votes"))
    )
    members = scratch.store(clusters.join(votes, "doc_id", "left"))
    return scratch.store(texts.join(broadcast_if_small(members), "doc_id").distinct())
