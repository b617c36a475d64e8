"""Queries that run each operator on a folder's full ``documents`` table and return easily comparable results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.llm.dedup.repeats import find_repeats
from thermotel.llm.dedup.simhash import near_duplicate_groups
from thermotel.llm.quality.classifier import train
from thermotel.llm.quality.rules import judge
from thermotel.llm.quality.statistics import with_statistics
from thermotel.llm.search.index import build_index, search
from thermotel.llm.sensitive import credentials, identifiers
from thermotel.llm.sensitive.disclosure import find_personal_data
from thermotel.llm.sensitive.spans import format_spans, filter_spans_by_kind
from thermotel.llm.tokens.best_fit import pack_best_fit
from thermotel.llm.tokens.bpe import count_tokens, round_trip
from thermotel.llm.tokens.packing import pack
from thermotel.llm.tokens.vocabulary import load_vocabulary
from thermotel.sources.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 512


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and token id checksum."""
    return boundary_records(
        pack(read_documents(spark, folder), load_vocabulary(TOKENIZER_FILE))
    )


def boundary_records(segments_df: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Bin-pack documents into 2,048-token sequences and return each one's position and token id checksum.

    Only long documents are split.
    """
    return pack_best_fit(
        read_documents(spark, folder), load_vocabulary(TOKENIZER_FILE)
    ).drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the 512-token limit."""
    counts_df = count_tokens(
        read_documents(spark, folder), load_vocabulary(TOKENIZER_FILE), keep=["doc_id"]
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    decoded_df = round_trip(
        read_documents(spark, folder), load_vocabulary(RANK_FILE), keep=["doc_id"]
    )
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is in repeated 200-byte substrings, and a digest of the remaining text."""
    repeats_df = find_repeats(read_documents(spark, folder), keep=["doc_id"])
    return repeats_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's identifier counts by kind, and the spans of identifiers and terms that disclose PII."""
    return _build_span_report(
        find_personal_data(read_documents(spark, folder), keep=["doc_id"]),
        identifiers.IDENTIFIER_KINDS,
    )


def bm25_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matches in the corpus for the full text of each document whose id is divisible by 50."""
    docs = read_documents(spark, folder)
    return search(
        build_index(docs), docs.filter(F.col("doc_id") % 50 == 0), key="doc_id"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's known-format secret counts by kind, and the spans of those secrets and random strings."""
    return _build_span_report(
        credentials.find_secrets(read_documents(spark, folder), keep=["doc_id"]),
        credentials.CREDENTIAL_KINDS,
    )


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    spans = F.col("spans")
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic statistics, whether it is kept, and its posterior probability of being good."""
    scored_df = judge(read_documents(spark, folder), keep=["doc_id"])
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a classifier trained on the labels of two thirds of the ids."""
    is_held_out = F.ifnull(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    stats_df = materialize(
        with_statistics(read_documents(spark, folder), keep=["doc_id"])
    )
    labels_df = (
        spark.read.parquet(f"{folder}/labels.parquet")
        .filter(~is_held_out)
        .select("doc_id", "quality")
        .distinct()
    )
    scored_df = train(stats_df.join(labels_df, "doc_id")).score(stats_df)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
