"""A sharded inverted index over all documents, with exact BM25 top-k search.

Each task indexes the documents it reads, so texts and postings are never shuffled. Only document frequencies are,
to make scores comparable across shards. Queries are stored in blocks of bounded size, and each task reads one block
and a subset of the shards directly from their files. Neither queries nor score thresholds are collected to the driver.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.accumulators import Accumulator, AddingAccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import sum_columns
from thermotel.llm.search.shards import (
    Bm25,
    Postings,
    QueryBatch,
    Shard,
    build_shard,
    to_single_list_array,
)
from thermotel.llm.texts import (
    CHUNK_BYTES,
    Texts,
    split_batches,
    named,
    with_row_id,
    lengths_to_offsets,
    to_valid_utf8,
)
from thermotel.llm.words import Words, with_distinct_terms, word_characters
from thermotel.operators.ordering import top_n_per_key
from thermotel.sources.scratch import (
    materialize,
    materialize_partitioned,
    single_row_arrow_batches,
)

log = logging.getLogger(__name__)

SHARD_BYTES, SHARD_DOCS = 24 << 20, 12_000
# Target size of a query block, measured in bytes of query terms. A task holds one block at a time.
QUERY_BLOCK_BYTES = 32 << 20

# Shards are searched in waves that grow by this factor. Each wave starts from the score thresholds reached so far.
_WAVE_GROWTH, _WAVES = 8, 8
_QUERY_BLOCK_SCHEMA = (
    "block INT, queries ARRAY<BIGINT>, vocabulary ARRAY<STRING>, in_corpus ARRAY<BIGINT>, asked ARRAY<INT>,"
    " offsets ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class InvertedIndex:
    """Two tables that can be saved anywhere and reloaded: one row per shard, and each ``term``'s ``frequency``."""

    shards: DataFrame
    frequencies: DataFrame


def build_index(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shard_docs: int = SHARD_DOCS,
) -> InvertedIndex:
    """Index the full text of every row. A null or empty text counts as a zero-length document and never matches."""
    input_df = docs.select(to_valid_utf8(text).alias("text"), named(key).alias("key"))
    word_chars = word_characters()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, postings, buffered_bytes = [], [], 0
        slices = (
            batch.slice(i, shard_docs)
            for batch in batches
            for i in range(0, batch.num_rows, shard_docs)
        )
        for chunk in split_batches(slices, CHUNK_BYTES // 2):
            if (
                buffered_bytes >= SHARD_BYTES
                or sum(map(len, keys)) + chunk.num_rows > shard_docs
            ):
                yield pa.RecordBatch.from_pydict(
                    build_shard(pa.concat_arrays(keys), postings)
                )
                keys, postings, buffered_bytes = [], [], 0
            texts = Texts.of(chunk["text"])
            keys.append(chunk["key"])
            postings.append(Postings.of(Words.of(texts, word_chars)))
            buffered_bytes += len(texts.data)
        if keys:
            yield pa.RecordBatch.from_pydict(
                build_shard(pa.concat_arrays(keys), postings)
            )

    schema = (
        f"keys ARRAY<{input_df.schema['key'].dataType.simpleString()}>, lengths ARRAY<BIGINT>, terms ARRAY<STRING>,"
        " frequencies ARRAY<BIGINT>, docs BINARY, counts BINARY"
    )
    wave = sum_columns(
        (F.spark_partition_id() % _WAVE_GROWTH**step > 0).cast("int")
        for step in range(1, _WAVES)
    )
    # A shard is a single multi-megabyte row. With one file per shard, tasks hold only one in memory at a time.
    shards_df = materialize_partitioned(
        input_df.mapInArrow(index_partition, schema).withColumn("wave", wave),
        "wave",
        "zstd",
        rows_per_file=1,
    )
    shard_terms_df = shards_df.select(F.inline(F.arrays_zip("terms", "frequencies")))
    doc_freqs_df = shard_terms_df.groupBy(F.col("terms").alias("term")).agg(
        F.sum("frequencies").alias("frequency")
    )
    return InvertedIndex(shards_df, materialize(doc_freqs_df))


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    key: str = "query_id",
    text: str = "text",
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top k documents for each query row as ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Each distinct query term counts once, with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. Ties are broken by
    ascending id, nulls last. A document must share a term with the query, so a query may return fewer than k rows,
    and a null or empty query returns none. Long queries are never truncated.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    total_length = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    wave_stats = (
        index.shards.groupBy("wave")
        .agg(F.count("*"), F.sum(F.size("lengths")), F.sum(total_length))
        .collect()
    )
    num_docs, num_words = (sum(row[i] for row in wave_stats) for i in (2, 3))
    bm25 = Bm25(num_docs, (num_words or 1) / (num_docs or 1), k1, b)

    input_df = queries.select(
        to_valid_utf8(text).alias("text"), named(key).alias("query_id")
    )
    query_terms_df = with_row_id(
        with_distinct_terms(input_df, ["query_id"])
    ).withColumnRenamed("row", "query")
    query_bytes = (
        query_terms_df.agg(
            F.sum(F.octet_length(F.array_join("terms", "")) + 4 * F.size("terms") + 16)
        ).first()[0]
        or 0
    )
    num_blocks = query_bytes // block_bytes + 1
    block_id = F.pmod(F.xxhash64("query"), F.lit(num_blocks)).cast("int").alias("block")

    def materialize_by_block(df: DataFrame) -> DataFrame:
        return materialize(df.repartitionById(num_blocks, "block")).coalesce(num_blocks)

    sc = queries.sparkSession.sparkContext
    sort_order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    blocks_df = materialize_by_block(
        _build_query_blocks(
            query_terms_df.select(block_id, "query", "terms"), index.frequencies
        )
    )
    posting_counts = sc.accumulator(np.zeros(2), AddingAccumulatorParam(0))
    top_k_df = None
    for waves in _merge_small_waves(
        {row[0]: row[1] * num_blocks for row in wave_stats}, sc.defaultParallelism
    ):
        shards_df = index.shards.filter(F.col("wave").isin(waves))
        if top_k_df is None:
            hits_df = _search_shards(shards_df, blocks_df, bm25, k, posting_counts)
        else:
            thresholds = F.collect_list(F.struct("query", "score")).alias("floors")
            thresholds_df = (
                top_k_df.filter(F.col("place") == k).groupBy(block_id).agg(thresholds)
            )
            wave_blocks_df = materialize_by_block(
                blocks_df.join(thresholds_df.hint("merge"), "block", "left")
            )
            hits_df = _search_shards(
                shards_df, wave_blocks_df, bm25, k, posting_counts
            ).union(top_k_df.drop("place"))
        with single_row_arrow_batches(queries.sparkSession):
            top_k_df = materialize(top_n_per_key(hits_df, ["query"], sort_order, k))
    log.info(
        "the queries' lists hold %d postings, and %d were read or looked up",
        *posting_counts.value,
    )

    hits_df = top_k_df.join(
        query_terms_df.select("query", "query_id").hint("merge"), "query"
    )
    return hits_df.select("query_id", F.col("place").alias("rank"), "doc_id", "score")


def _build_query_blocks(
    query_terms_df: DataFrame, doc_freqs_df: DataFrame
) -> DataFrame:
    """Return one row per block in the :class:`QueryBatch` layout, dropping terms that are not in the corpus."""

    def build_block_row(terms: pa.Table) -> pa.Table:
        queries_by_term = terms["askers"].combine_chunks()
        query_ids, query_indices = np.unique(
            queries_by_term.flatten().to_numpy(), return_inverse=True
        )
        term_indices = (
            pc.list_parent_indices(queries_by_term)
            .take(query_indices.argsort(kind="stable"))
            .cast(pa.int32())
        )
        columns = {
            "queries": query_ids,
            "vocabulary": terms["term"].combine_chunks(),
            "in_corpus": terms["frequency"].combine_chunks(),
            "asked": term_indices,
            "offsets": lengths_to_offsets(np.bincount(query_indices)),
        }
        return pa.table(
            {"block": terms["block"][:1]}
            | {name: to_single_list_array(values) for name, values in columns.items()}
        )

    # Aggregate before the join, so each term is joined once per block regardless of how many queries contain it.
    grouped_terms = query_terms_df.withColumn("term", F.explode("terms")).groupBy(
        "block", "term"
    )
    matched_df = grouped_terms.agg(F.collect_list("query").alias("askers")).join(
        doc_freqs_df.hint("merge"), "term"
    )
    return matched_df.groupBy("block").applyInArrow(
        build_block_row, _QUERY_BLOCK_SCHEMA
    )


def _merge_small_waves(
    tasks_per_wave: Mapping[int, int], num_cores: int
) -> list[list[int]]:
    """Return the waves as ordered groups, merging the first few if each alone would leave most cores idle."""
    waves, num_merged = sorted(tasks_per_wave), 1
    while (
        num_merged < len(waves)
        and 2 * sum(tasks_per_wave[wave] for wave in waves[:num_merged]) < num_cores
    ):
        num_merged += 1
    return [waves[:num_merged], *([wave] for wave in waves[num_merged:])]


def _search_shards(
    shards_df: DataFrame,
    blocks_df: DataFrame,
    bm25: Bm25,
    k: int,
    posting_counts: Accumulator,
) -> DataFrame:
    """Search every shard for every query block. The join hint makes tasks read both directly from their files."""

    def search_shard(row: pa.RecordBatch) -> pa.RecordBatch:
        query_ids, doc_freqs, *query_term_arrays = (
            row[name].flatten().to_numpy()
            for name in ("queries", "in_corpus", "asked", "offsets")
        )
        thresholds = np.zeros(len(query_ids))
        if "floors" in row.schema.names:
            threshold_query_ids, scores = row["floors"].flatten().flatten()
            thresholds[query_ids.searchsorted(threshold_query_ids)] = scores
        shard = Shard(
            row,
            bm25,
            QueryBatch(
                row["vocabulary"].flatten(), bm25.weights(doc_freqs), *query_term_arrays
            ),
        )
        query_indices, doc_ids, scores = shard.search(thresholds, k)
        posting_counts.add(np.array([shard.postings_asked, shard.postings_read]))
        return pa.RecordBatch.from_pydict(
            {"query": query_ids[query_indices], "doc_id": doc_ids, "score": scores}
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            search_shard(batch.slice(i, 1))
            for batch in batches
            for i in range(batch.num_rows)
        )

    key_type = shards_df.schema["keys"].dataType.elementType.simpleString()
    pairs_df = shards_df.crossJoin(blocks_df.hint("shuffle_replicate_nl"))
    return pairs_df.mapInArrow(
        search_partition, f"query BIGINT, doc_id {key_type}, score DOUBLE"
    )
