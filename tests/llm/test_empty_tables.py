"""Every corpus job over tables without rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from fleetveil.llm import (archives, chat, exact_dedup, languages, licenses, mixing, packing,
                           quality, resampling, simhash, top_scores, url_filter)
from fleetveil.tables import read_table

JOBS = [archives.archived_pages, exact_dedup.document_copies, licenses.document_licenses,
        packing.packed_documents, quality.document_quality, simhash.document_groups,
        top_scores.embedding_neighbours, mixing.document_mix, resampling.benchmark_like_documents,
        languages.document_languages, corpus_pipeline.run]


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "embeddings", "pages", "benchmark", "labels", "conversations"):
        read_table(spark, small, name).where("false").write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_no_conversations_and_no_urls(spark, empty):
    assert chat.conversation_digests(read_table(spark, empty, "conversations")).collect() == []
    # Rules made up for the test.
    rules = spark.createDataFrame([("com", "/", "allow"), ("net", "/es/", "block")],
                                  "host string, path string, verdict string")
    urls = read_table(spark, empty, "pages").select("page_id", "url")
    assert url_filter.judge_urls(urls, rules).collect() == []
    one = spark.createDataFrame([(1, "https://a.com/x")], "page_id long, url string")
    assert url_filter.judge_urls(one, rules.where("false")).count() == 1
