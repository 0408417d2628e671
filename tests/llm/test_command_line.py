"""Tests for running the corpus jobs from the command line. The archive is synthetic."""

import pytest

from leasemill import cli
from leasemill.llm.__main__ import JOBS, OPTIONS
from tests.helpers import assert_rows, data_dir


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    def run_job(*args):
        cli.main(
            [*args, "--output", f"{tmp_path}/result"],
            {job.__name__: job for job in JOBS},
            OPTIONS,
        )
        return spark.read.parquet(f"{tmp_path}/result")

    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return run_job


def test_conversations_without_quotes_are_not_split(spark, run):
    conversations_df = spark.read.parquet(
        f"{data_dir('sf0.001')}/conversations.parquet"
    )
    chats_df = run("dialogues", data_dir("sf0.001")).selectExpr(
        "conv_id", "regexp_count(chat, 'im_start')"
    )
    assert assert_rows(chats_df, conversations_df.groupBy("conv_id").count().collect())


def test_identical_texts_have_same_fingerprint(spark, run):
    documents_df = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    fingerprints_df = run("document_fingerprints", data_dir("sf0.001")).join(
        documents_df, "doc_id"
    )
    assert (
        fingerprints_df.select("text", "fingerprint").distinct().count()
        == documents_df.select("text").distinct().count()
    )


def test_converts_arc_directory_to_warc(run, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "one.arc").write_bytes(
        b"dns:a.test 0.0.0.0 19990101000000 text/dns 9\nshort"
    )
    counts_df = run(
        "converted_archives", f"{tmp_path}/old", "--target", f"{tmp_path}/new"
    )
    assert_rows(counts_df, [("response", "truncated", 1)])
    assert len(list(tmp_path.glob("new/*.warc.gz"))) == 1
