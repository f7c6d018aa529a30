"""Test the pipeline's stage checkpoints and CLI using stub stages."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fairtally.llm import queries
from fairtally.sources.store import SettingsMismatchError
from tests.llm.corpora import make_documents_df
from tests.llm.test_toxicity import LABELS_SCHEMA
from tests.support import frame, collect_sorted_rows


@pytest.fixture
def corpus(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "one"), (2, "two"), (3, None)]).selectExpr(
        "*", "1 AS `a b`"
    )
    docs.write.parquet(f"{tmp_path}/data/documents.parquet")
    frame(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/data/labels.parquet")
    return f"{tmp_path}/data"


def patch_filter_stages(monkeypatch, **conditions):
    stages = [
        (name, lambda spark, docs, sf_dir, condition=condition: docs.filter(condition))
        for name, condition in conditions.items()
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)


def test_failed_run_resumes_after_last_committed_stage(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    argv = [corpus, f"{tmp_path}/state"]
    failing_condition = "assert_true(doc_id < 3, 'crash') IS NULL"
    patch_filter_stages(monkeypatch, first="doc_id > 1", second=failing_condition)
    with pytest.raises(Exception, match="crash"):
        corpus_pipeline.main(argv)
    assert capsys.readouterr().out == "first: 2 rows\n"

    patch_filter_stages(monkeypatch, first=failing_condition, second="text IS NULL")
    corpus_pipeline.main([*argv, "--save", f"{tmp_path}/out"])
    assert capsys.readouterr().out == "first: 2 rows\nsecond: 1 rows\n"
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (3, None, "web", 1)
    ]


def test_resume_rejects_added_input_files(spark, corpus, tmp_path, monkeypatch):
    patch_filter_stages(monkeypatch, only="true")
    corpus_pipeline.main([corpus, f"{tmp_path}/state"])
    make_documents_df(spark, [(4, "four")]).write.parquet(
        f"{corpus}/documents.parquet", mode="append"
    )
    with pytest.raises(SettingsMismatchError):
        corpus_pipeline.main([corpus, f"{tmp_path}/state"])


def test_resume_rejects_overwritten_input_file(spark, corpus, tmp_path, monkeypatch):
    patch_filter_stages(monkeypatch, only="true")
    path = f"{corpus}/documents.parquet/rewritten.parquet"
    pq.write_table(pa.table({"doc_id": [8], "text": ["old"]}), path)
    corpus_pipeline.main([corpus, f"{tmp_path}/state"])
    pq.write_table(pa.table({"doc_id": [9], "text": ["new"]}), path)
    with pytest.raises(SettingsMismatchError):
        corpus_pipeline.main([corpus, f"{tmp_path}/state"])


def test_resume_rejects_changed_threshold(spark, corpus, tmp_path, monkeypatch):
    patch_filter_stages(monkeypatch, only="true")
    corpus_pipeline.main([corpus, f"{tmp_path}/state"])
    monkeypatch.setattr(queries, "TOXIC_FROM", 0.5)
    with pytest.raises(SettingsMismatchError):
        corpus_pipeline.main([corpus, f"{tmp_path}/state"])
