"""End-to-end pipeline tests and edge-case contract tests for all operators. Addresses and keys are synthetic."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import generate_text, table
from thermotel.llm import queries
from thermotel.llm.dedup.repeats import find_repeats
from thermotel.llm.dedup.simhash import near_duplicate_groups
from thermotel.llm.quality.classifier import train
from thermotel.llm.quality.rules import judge
from thermotel.llm.quality.statistics import with_statistics
from thermotel.llm.search.index import build_index, search
from thermotel.llm.sensitive.credentials import find_secrets
from thermotel.llm.sensitive.disclosure import find_personal_data
from thermotel.llm.texts import CHUNK_BYTES
from thermotel.llm.tokens.best_fit import pack_best_fit
from thermotel.llm.tokens.bpe import count_tokens, round_trip
from thermotel.llm.tokens.packing import pack
from thermotel.llm.tokens.vocabulary import load_vocabulary

VOCABULARY = load_vocabulary(queries.TOKENIZER_FILE)
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = "row terms spans ids marks words kept score quality carried_0 source_0 a.b c`d".split()
OPERATORS = {
    "simhash": near_duplicate_groups,
    "packing": lambda docs: pack(docs, VOCABULARY, keep=None),
    "best_fit": lambda docs: pack_best_fit(docs, VOCABULARY, keep=None),
    "counts": lambda docs: count_tokens(docs, VOCABULARY),
    "round_trip": lambda docs: round_trip(docs, VOCABULARY),
    "repeats": find_repeats,
    "personal_data": find_personal_data,
    "search": lambda docs: search(build_index(docs), docs, k=1, key="doc_id"),
    "secrets": find_secrets,
    "rules": judge,
    "classifier": lambda docs: train(with_statistics(docs), "doc_id").score(
        with_statistics(docs)
    ),
}


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    spark, name
):
    docs = with_conflicting_columns(
        table(spark, ["some words", "some words", None, "other"], [1, 1, 0, None])
    )
    rows = OPERATORS[name](docs).collect()
    assert len(rows) == (3 if name == "search" else 4)
    if name not in ("simhash", "search"):
        assert all(
            row[column] == f"own {column}"
            for row in rows
            for column in ("row", "words", "carried_0", "a.b", "c`d")
        )
    assert OPERATORS[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_schema_and_values(spark, name, stage):
    text = generate_text(1, 80)
    docs = with_conflicting_columns(table(spark, [text, None], [None, 2]))
    result_df = stage(spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    assert (None, text, *(f"own {column}" for column in CONFLICTING_COLUMNS)) in map(
        tuple, result_df.collect()
    )
    assert stage(spark, docs.limit(0), "").collect() == []


def test_packing_stage_handles_nulls_duplicates_and_empty_input(spark):
    docs = with_conflicting_columns(table(spark, ["a b", None, None], [None, 2, 2]))
    pieces = (
        corpus_pipeline.packing(spark, docs, "")
        .orderBy("offset")
        .select("doc_id", "offset", "length")
    )
    assert list(map(tuple, pieces.collect())) == [(None, 0, 3), (2, 3, 1), (2, 4, 1)]
    assert corpus_pipeline.packing(spark, docs.limit(0), "").collect() == []


def test_inline_table_rows_are_packed_without_overlap(spark):
    docs = spark.sql("VALUES (1, 'a'), (2, 'b'), (3, 'c') AS docs(doc_id, text)")
    assert sorted(row.offset for row in pack(docs, VOCABULARY).collect()) == [0, 2, 4]


def write_documents(spark, texts, output_dir):
    docs = table(spark, texts).withColumns(
        {"lang": F.lit("en"), "source": F.lit(None).cast("string")}
    )
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return str(output_dir)


def decoded(pieces):
    ids_by_doc = {}
    for piece in pieces.orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    return {
        doc_id: b"".join(VOCABULARY.strings.take(ids[:-1]).to_pylist()).decode()
        for doc_id, ids in ids_by_doc.items()
    }


def test_packed_output_reflects_every_stage(spark, tmp_path):
    clean_texts = [generate_text(seed, 300) for seed in range(12)]
    passage = generate_text(50, 80)
    first, second, third, fourth, fifth = (
        generate_text(seed, 40) for seed in range(60, 65)
    )
    texts = [
        *clean_texts,
        f"{first}1{passage}2",
        f"{second}3{passage}4",
        f"{third} ann@example.com, password=tr0ub4dor",
    ]
    expected = [*clean_texts, f"{first}12", f"{second}34", f"{third} [EMAIL], [SECRET]"]
    texts += [
        f"{fourth} 9c8b45435718dcc700c184a7e303cdc6",
        f"{fifth} EXAMPLE_AUTH=q8Zr2LmX0vTb7KcW4yNp9HsD1fGj",
    ]
    expected += [f"{fourth} [SECRET]", f"{fifth} EXAMPLE_AUTH=[SECRET]"]
    dropped_texts = [
        clean_texts[0],
        clean_texts[1].replace(" ", "  "),
        None,
        "$$$ ".join(first.split()),
    ]
    sf_dir = write_documents(spark, [*texts, *dropped_texts], tmp_path)
    assert decoded(corpus_pipeline.run(spark, sf_dir)) == dict(enumerate(expected))


@pytest.fixture(scope="module")
def long_text():
    text = generate_text(70, 900_000)
    assert len(text) > CHUNK_BYTES
    return text


def test_stages_fully_process_text_longer_than_chunk_size(spark, tmp_path, long_text):
    passage = generate_text(71, 80)
    other_text = generate_text(72, 200)
    full_text = f"{long_text}1{passage}2 ann@example.com"
    sf_dir = write_documents(
        spark, [full_text, full_text, f"{other_text}3{passage}"], tmp_path
    )
    assert decoded(corpus_pipeline.run(spark, sf_dir)) == {
        0: f"{long_text}12 [EMAIL]",
        2: f"{other_text}3",
    }


def test_standalone_operators_fully_process_text_longer_than_chunk_size(
    spark, long_text
):
    full_text = f"{long_text} token=quuxquux"
    docs = table(spark, [full_text, "short"]).cache()
    n_tokens, decoded_bytes = (
        round_trip(docs, VOCABULARY)
        .filter("doc_id = 0")
        .select(F.size("ids"), "decoded")
        .first()
    )
    assert decoded_bytes.decode() == full_text and count_tokens(
        docs, VOCABULARY, keep=[]
    ).first() == (len(full_text), n_tokens)
    assert decoded(pack_best_fit(docs, VOCABULARY)) == {0: full_text, 1: "short"}
    assert find_secrets(docs).select("spans").first()[0] == [
        ("assign", len(long_text) + 1, len(full_text))
    ]
    assert [
        row.doc_id
        for row in search(
            build_index(docs), table(spark, ["quuxquux"]), key="doc_id"
        ).collect()
    ] == [0]


def test_queries_match_hand_computed_results(spark, tmp_path):
    text = "é 10.0.0.1 token=abcdef"
    sf_dir = write_documents(spark, [text, None], tmp_path)

    def run_query(query):
        return [
            tuple(row)[1:] for row in query(spark, sf_dir).orderBy("doc_id").collect()
        ]

    def sha256(value):
        return hashlib.sha256(value.encode()).hexdigest()

    ids = "2634 838 13 15 13 15 13 16 11241 28 39305 4299"
    assert run_query(queries.simhash_near_dedup)[1] == ("0" * 16, 1)
    checksums = [
        zlib.crc32(np.array(token_ids, "<u4").tobytes())
        for token_ids in ([*map(int, ids.split()), 0], [0])
    ]
    packed_rows = run_query(queries.sequence_packing)
    assert [row[:5] for row in packed_rows] == [
        (0, 13, checksums[0], 13, 0),
        (0, 1, checksums[1], 1, 0),
    ]
    assert [row[5] for row in packed_rows] in ([0, 13], [1, 0])
    assert run_query(queries.token_counts) == [(24, 12, False), (0, 0, False)]
    assert run_query(queries.bpe_round_trip) == [
        (12, sha256(ids), sha256(text)),
        (0, sha256(""), sha256("")),
    ]
    assert run_query(queries.suffix_array_dedup) == [
        (24, 0, 0, sha256(text)),
        (0, 0, 0, sha256("")),
    ]
    assert run_query(queries.personal_data) == [
        (0, 1, 0, 0, sha256("ip:2:10"), "ip:2:10"),
        (0, 0, 0, 0, sha256(""), ""),
    ]
    assert run_query(queries.secret_scan) == [
        (1, 0, 0, sha256("assign:11:23"), "assign:11:23"),
        (0, 0, 0, sha256(""), ""),
    ]
    quality_rows = [row[:7] for row in run_query(queries.quality_rules)]
    assert quality_rows == [(3, 21, 0, 0, 0, True, False), (0, 0, 0, 0, 0, True, False)]
