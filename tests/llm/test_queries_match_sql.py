"""Test that corpus queries with exact results match their reference SQL on typical, edge-case and empty tables."""

import math
import random

import pytest

from fenceline.llm import queries
from fenceline.sql_text import statement
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    rng = random.Random(0)
    words = generate_text(rng, 60).split()
    # These have 16, 20 and 26 shingles: Jaccard similarity is exactly 0.8 for the first two, just below for the last two.
    prefixes = [" ".join(words[:length]) for length in (19, 23, 29)]
    chain_texts = [" ".join(words[start : start + 20]) for start in range(30, 40)]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *prefixes, *reversed(chain_texts), *EDGE_CASE_TEXTS],
            start=-5,
        )
    )
    tied_vectors = [
        [rng.choice([-1.0, -0.01, 0.0, 0.01, 0.5]) for _ in range(2)] for _ in range(60)
    ]
    vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf], *tied_vectors]
    return write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"),
        documents=[(doc_id, text, None, None, None) for doc_id, text in rows],
        pages=[(page_id, None, text) for page_id, text in rows],
        embeddings=[
            (10 * index, vector) for index, vector in enumerate(vectors, start=-8)
        ],
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.exact_top_matches, queries.archive_round_trip],
)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_corpus", "empty_corpus"])
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, statement(query.__name__))
