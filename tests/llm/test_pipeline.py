"""Test end to end that each pipeline stage's output is reflected in the packed sequences."""

import random
from collections import Counter

import corpus_pipeline
from fenceline.llm import queries
from tests.llm.corpus import generate_text, write_corpus
from tests.support import collect_rows


def test_removes_toxic_and_duplicate_documents_then_mixes_and_packs(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (doc_id, generate_text(rng, 50), "en", "a" if doc_id < 60 else None, None)
        for doc_id in range(90)
    ]
    # "snorg" is a made-up toxic word. Only half of the documents that contain it are labeled.
    toxic_rows = [
        (doc_id, f"{generate_text(rng, 50)} snorg", "en", "a", None)
        for doc_id in range(100, 140)
    ]
    near_duplicate_rows = [
        (doc_id + 200, f"{text} again", *rest)
        for doc_id, text, *rest in clean_rows[::5]
    ]
    edge_case_rows = [
        clean_rows[70],
        (300, None, None, None, None),
        (None, "", None, None, 0),
    ]
    labels = [
        *((doc_id, 0) for doc_id, *_ in clean_rows[:50]),
        *((doc_id, 1) for doc_id, *_ in toxic_rows[:20]),
        (60, None),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=clean_rows + toxic_rows + near_duplicate_rows + edge_case_rows,
        labels=labels,
    )

    assert sorted(
        collect_rows(queries.toxicity_grades(spark, data_dir).filter("toxic"), "doc_id")
    ) == [row[:1] for row in toxic_rows]
    packed_counts = Counter(
        doc_id
        for (doc_id,) in collect_rows(corpus_pipeline.run(spark, data_dir), "doc_id")
    )
    assert [packed_counts.pop(doc_id) for doc_id in (*range(60, 90), 300, None)] == [
        2
    ] * 32
    assert (
        packed_counts.keys() < set(range(60))
        and list(packed_counts.values()) == [1] * 30
    )


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[], labels=[])
    ).isEmpty()
