import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_sorted_by_id, generate_text, table
from tests.support import data_dir
from thermotel.llm.queries import bm25_top_k, read_documents
from thermotel.llm.search.index import build_index, search
from thermotel.llm.search.shards import Bm25, Postings, QueryBatch, Shard, build_shard
from thermotel.llm.texts import Texts
from thermotel.llm.words import Words, word_characters


def brute_force_search(texts, query, k):
    docs = [Counter(re.findall(r"[^\W_]+", (text or "").lower())) for text in texts]
    doc_freqs = Counter(term for doc in docs for term in doc)
    avg_doc_length = sum(doc.total() for doc in docs) / len(docs)
    terms = sorted(set(re.findall(r"[^\W_]+", (query or "").lower())))

    def bm25_score(doc):
        norm = 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length)
        idfs = (
            math.log(1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            for term in terms
        )
        return sum(
            idf * doc[term] * 2.2 / (doc[term] + norm) for idf, term in zip(idfs, terms)
        )

    return sorted(
        (
            (doc_id, score)
            for doc_id, score in enumerate(map(bm25_score, docs))
            if score
        ),
        key=lambda hit: -hit[1],
    )[:k]


def assert_same_hits(hits, expected):
    assert [doc_id for doc_id, _ in hits] == [doc_id for doc_id, _ in expected]
    assert [score for _, score in hits] == pytest.approx(
        [score for _, score in expected], rel=1e-4, abs=1e-4
    )


def test_search_matches_brute_force_across_shards_waves_and_query_blocks(spark):
    texts = [
        None,
        "",
        "Été à l'eau",
        *(generate_text(seed, 5 + seed) for seed in range(150)),
    ]
    texts += [generate_text(7, 12), generate_text(300, 20_000)] + [
        generate_text(7, 12)
    ] * 25
    queries = [
        None,
        "",
        "unheard",
        "ÉTÉ été",
        "the",
        *texts[3::20],
        generate_text(7, 12),
        texts[154],
    ]
    index = build_index(table(spark, texts), shard_docs=9)
    assert index.shards.select("wave").distinct().count() > 1
    rows = (
        search(index, table(spark, queries), k=5, key="doc_id", block_bytes=60_000)
        .orderBy("rank")
        .collect()
    )
    for query_id, query in enumerate(queries):
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in query_rows] == list(range(1, len(query_rows) + 1))
        assert_same_hits(
            [(row.doc_id, row.score) for row in query_rows],
            brute_force_search(texts, query, 5),
        )


def test_bm25_top_k_matches_brute_force_on_sample_documents(spark):
    docs = collect_sorted_by_id(read_documents(spark, data_dir("sf0.001")))
    rows = bm25_top_k(spark, data_dir("sf0.001")).orderBy("rank").collect()
    for query in (doc for doc in docs if doc.doc_id % 50 == 0):
        expected = brute_force_search([doc.text for doc in docs], query.text, 10)
        hits = [(row.doc_id, row.score) for row in rows if row.query_id == query.doc_id]
        assert_same_hits(hits, [(docs[i].doc_id, score) for i, score in expected])


@pytest.mark.parametrize(
    ("query", "most_read"),
    [("the ba kilo", 1 / 3), ("the", 1), (generate_text(5_000, 300), 1)],
)
def test_skipping_postings_does_not_change_hits(query, most_read):
    texts = [generate_text(seed, 10 + seed % 90) for seed in range(1_000)]
    doc_words, query_words = (
        Words.of(Texts.of(pa.array(batch)), word_characters())
        for batch in (texts, [query])
    )
    shard_row = pa.RecordBatch.from_pydict(
        build_shard(pa.array(range(1_000)), [Postings.of(doc_words)])
    )
    scorer = Bm25(1_000, len(doc_words.terms) / 1_000)
    expected = brute_force_search(texts, query, 3)
    doc_freqs = dict(
        zip(shard_row["terms"][0].as_py(), shard_row["frequencies"][0].as_py())
    )
    weights = scorer.weights(
        np.array(
            [doc_freqs.get(term, 0) for term in query_words.dictionary.to_pylist()]
        )
    )
    queries = QueryBatch(
        query_words.dictionary,
        weights,
        np.arange(len(weights)),
        np.array([0, len(weights)]),
    )
    for min_score in (0.0, expected[-1][1] - 1e-3):
        shard = Shard(shard_row, scorer, queries, block_docs=16)
        _, keys, scores = shard.search(np.array([min_score]), 3)
        assert_same_hits(list(zip(keys.to_pylist(), scores)), expected)
    assert shard.postings_read < most_read * shard.postings_asked


def test_queries_are_not_collected_to_driver(spark, monkeypatch):
    docs_df = table(
        spark, [generate_text(seed, 30) for seed in range(200)]
    ).repartition(20)
    collected = []
    original_collect = type(docs_df).collect
    monkeypatch.setattr(
        type(docs_df),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    monkeypatch.delattr(type(docs_df), "toArrow")
    hits_df = search(build_index(docs_df, shard_docs=4), docs_df, k=2, key="doc_id")
    assert sum(map(len, collected)) < 10
    assert [
        row.doc_id for row in hits_df.filter("rank = 1").orderBy("query_id").collect()
    ] == list(range(200))


def test_search_preserves_rows_with_duplicate_and_null_ids(spark):
    docs_df = table(spark, ["a b"] * 3, [None, 5, 5])
    rows = search(build_index(docs_df), docs_df, key="doc_id").collect()
    expected = [
        (query_id, rank, doc_id)
        for query_id in (None, 5, 5)
        for rank, doc_id in ((1, 5), (2, 5), (3, None))
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)


def test_single_task_writes_one_file_per_shard(spark):
    docs_df = table(spark, [generate_text(seed, 30) for seed in range(20)]).coalesce(1)
    index = build_index(docs_df, shard_docs=4)
    assert len(index.shards.inputFiles()) == index.shards.count() > 1
    original_batch_size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (
        search(index, docs_df, k=1, key="doc_id").filter("query_id = doc_id").count()
        == 20
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        == original_batch_size
    )


@pytest.mark.parametrize("k", [1, 10, 60])
def test_per_document_score_bounds_for_frequent_terms_do_not_change_hits(k):
    texts = [
        "",
        *(generate_text(seed, 20 + seed) for seed in range(300)),
        *[generate_text(250, 270)] * 50,
    ]
    query = texts[-1]
    doc_words, query_words = (
        Words.of(Texts.of(pa.array(batch)), word_characters())
        for batch in (texts, [query])
    )
    shard_row = pa.RecordBatch.from_pydict(
        build_shard(pa.array(range(len(texts))), [Postings.of(doc_words)])
    )
    scorer = Bm25(len(texts), len(doc_words.terms) / len(texts))
    expected = brute_force_search(texts, query, k)
    doc_freqs = dict(
        zip(shard_row["terms"][0].as_py(), shard_row["frequencies"][0].as_py())
    )
    weights = scorer.weights(
        np.array([doc_freqs[term] for term in query_words.dictionary.to_pylist()])
    )
    queries = QueryBatch(
        query_words.dictionary,
        weights,
        np.arange(len(weights)),
        np.array([0, len(weights)]),
    )
    min_score = 0.0
    # The second search uses the last hit's exact score as its threshold, so an underestimated bound would prune that hit.
    for _ in range(2):
        shard = Shard(shard_row, scorer, queries)
        _, keys, scores = shard.search(np.array([min_score]), k)
        assert_same_hits(list(zip(keys.to_pylist(), scores)), expected)
        assert shard.postings_bounded > (0 if min_score else shard.postings_asked / 2)
        min_score = scores[-1]
