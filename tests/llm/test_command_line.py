"""Test that the CLI writes complete results and never overwrites existing output."""

import zipfile

import pytest
from pyspark.errors import AnalysisException

from fenceline.llm import cli
from tests.llm.corpus import read_stored_rows, write_corpus


def run(spark, *argv):
    cli.run(spark, cli.parse_arguments(list(map(str, argv))))


def test_writes_result_and_retains_archives(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, pages=[(1, "https://example.org/a", "<p>same"), (2, None, "<p>same")]
    )
    run(
        spark,
        "archive_round_trip",
        data_dir,
        "--folder",
        tmp_path / "kept",
        "--output",
        tmp_path / "result.parquet",
    )
    output_rows = read_stored_rows(
        tmp_path, "result", "page_id", "record_type", "refers_to"
    )
    assert sorted(output_rows) == [(1, "revisit", 2), (2, "response", None)]
    assert {
        zipfile.is_zipfile(archive_path)
        for archive_path in (tmp_path / "kept").glob("*.wacz")
    } == {True}


def test_prints_result_and_rejects_existing_output_path(spark, tmp_path, capsys):
    data_dir = write_corpus(tmp_path, embeddings=[(20, [1.0]), (21, [0.5])])
    run(spark, "exact_top_matches", data_dir)
    assert "|20|1|21|2048|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(AnalysisException, match="already exists"):
        run(spark, "exact_top_matches", data_dir, "--output", data_dir)


def test_loads_tokenizers_from_tokenizer_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="elsewhere"):
        run(
            spark,
            "token_counts",
            write_corpus(tmp_path),
            "--tokenizer-dir",
            tmp_path / "elsewhere",
        )
