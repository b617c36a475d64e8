"""Masking of personal identifiers and of the terms from which they could be inferred.

The information content of a protected entity c is ``IC(c) = -log p(c)``. To someone who knows the corpus, a term t
discloses ``PMI(c; t) = log p(c | t) / p(c)`` of that information. A term is revealing if, for any entity,
``PMI >= IC / strictness`` (Sanchez and Batet, "C-sanitized", 2016). Revealing terms are replaced everywhere, even in
texts that do not mention the entity, with the nearest safe broader term or, if there is none, a removal placeholder.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from thermotel.llm.sensitive.cooccurrence import (
    should_use_posting_list,
    count_cooccurrences,
)
from thermotel.llm.sensitive.credentials import REDACTED, SecretScanner
from thermotel.llm.sensitive.identifiers import (
    IDENTIFIER_KINDS,
    PREFILTER_PATTERN,
    normalize_identifier,
    find_identifiers,
)
from thermotel.llm.sensitive.spans import (
    SPANS_TYPE,
    Span,
    prefilter_rows,
    sort_and_mask_spans,
)
from thermotel.llm.texts import (
    Carried,
    Texts,
    split_batches,
    with_row_id,
    lengths_to_offsets,
    to_valid_utf8,
    with_arrow_columns,
    transform_text_column,
)
from thermotel.llm.words import Words, with_distinct_terms, word_characters
from thermotel.sources.scratch import materialize

REMOVED = "[REMOVED]"
# Revealing terms and duplicate-text hashes are broadcast up to this size. Larger sets fall back to a shuffle.
BROADCAST_BYTES = 16 << 20

_STRING_LIST_TYPE = pa.list_(pa.string())
_TERM_STATS_SCHEMA = pa.schema(
    [
        ("term", pa.string()),
        ("texts", pa.int64()),
        ("entities", _STRING_LIST_TYPE),
        ("terms", _STRING_LIST_TYPE),
        ("docs", pa.int64()),
    ]
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Configures which terms to protect besides identifiers, and how strictly. All terms are single lowercase words.

    At ``strictness`` 1, a term reveals an entity only if it never occurs without it; higher values catch weaker
    associations. A term must co-occur with an entity, anywhere in the text, in at least ``min_documents`` distinct texts.
    """

    protected_terms: Sequence[str] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)
    strictness: float = 1.01
    min_documents: int = 2


def find_revealing_terms(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each revealing ``term`` with its ``disclosure``, the largest fraction of an entity's information it exposes.

    ``p(c | t)`` is the fraction of distinct texts containing the term that also contain the entity, at any distance,
    so duplicates count as a single observation. ``p(c)`` is the fraction of all documents containing the entity.
    Protected words and words inside identifiers are always masked, and are excluded from the term counts.
    """
    characters = word_characters()

    def extract_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield from _extract_term_stats(*chunk.columns, characters, policy)

    texts = docs.select(to_valid_utf8(text).alias("text"))
    stats = with_row_id(
        _deduplicate_texts(texts, broadcast_bytes).mapInArrow(
            extract_stats, from_arrow_schema(_TERM_STATS_SCHEMA)
        )
    )
    entity_texts = stats.where(F.col("entities").isNotNull())
    mentions = entity_texts.select(
        "row",
        "docs",
        F.size("terms").alias("terms"),
        F.explode("entities").alias("entity"),
    )
    entities = materialize(
        _find_candidate_entities(mentions, texts.count() or 1, policy)
    )
    max_term_texts, min_share = entities.agg(
        F.max("most_texts"), F.min("share")
    ).first()
    entity_rows = materialize(
        mentions.join(entities, "entity").select(
            "row", "entity", "prior", "most_texts", "is_listed"
        )
    )

    entity_texts = entity_texts.join(
        entity_rows.select("row").distinct(), "row", "left_semi"
    )
    term_rows = entity_texts.select("row", F.explode("terms").alias("term"))
    min_overlap = F.greatest(
        F.ceil(F.col("term_texts") * (min_share or 1.0) - 1e-9),
        F.lit(policy.min_documents),
    )
    terms = materialize(
        stats.where(F.col("term").isNotNull())
        .select("term", "texts")
        .unionByName(term_rows, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.sum("texts").alias("term_texts"), F.count("row").alias("beside_entities")
        )
        .where(
            (F.col("term_texts") <= (max_term_texts or 0))
            & (F.col("beside_entities") >= min_overlap)
        )
        .select("term", "term_texts", min_overlap.alias("needed"))
    )
    pairs = count_cooccurrences(
        materialize(term_rows.join(terms, "term")), entity_rows
    ).where(F.col("together") >= policy.min_documents)
    # PMI / IC. An entity present in every document has zero information content and yields null.
    disclosure = 1 - F.try_divide(
        F.log(F.col("together") / F.col("term_texts")), F.log("prior")
    )
    max_disclosures = pairs.groupBy("term").agg(F.max(disclosure).alias("disclosure"))
    return max_disclosures.where(F.col("disclosure") >= 1 / policy.strictness)


def find_personal_data(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text: str = "text",
    keep: Sequence[str] | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    secrets: SecretScanner | None = None,
) -> DataFrame:
    """Add the ``spans`` of identifiers and of revealing or protected words (kind "term"), and the ``sanitized`` text.

    Spans are sorted by start, then in ``IDENTIFIER_KINDS`` order. Words inside an identifier get no separate span.
    Each identifier is replaced with its kind, e.g. "[EMAIL]". Matches from the ``secrets`` scanner are masked in the
    same pass. Null text yields no spans and an empty string. Texts of any length are processed in full.
    """
    revealing_df = materialize(
        find_revealing_terms(docs, policy, text, broadcast_bytes).select("term")
    )
    passthrough = Carried.of(docs, keep, ("spans", "sanitized"))
    input_df = docs.select(to_valid_utf8(text).alias("text"), *passthrough.hidden())
    characters, broadcast_terms = word_characters(), pa.array(
        policy.protected_terms, pa.string()
    )
    if (
        revealing_df.agg(F.sum(F.octet_length("term") + 4)).first()[0] or 0
    ) <= broadcast_bytes:
        broadcast_terms = pa.concat_arrays(
            [
                broadcast_terms,
                revealing_df.toArrow()["term"].combine_chunks().cast(pa.string()),
            ]
        )
        input_df = input_df.withColumn("terms", F.lit(None).cast("array<string>"))
    else:
        input_df = _join_revealing_terms(input_df, revealing_df)
    generalisations = _find_safe_generalisations(revealing_df, policy)

    def get_replacement(kind: str, value: str) -> str:
        if kind == "term":
            return generalisations.get(value.lower(), REMOVED)
        return f"[{kind.upper()}]" if kind in IDENTIFIER_KINDS else REDACTED

    def sanitize_batch(strings: pa.Array, joined_terms: pa.Array) -> list:
        spans_by_row = defaultdict(list, _find_identifiers_by_row(strings))
        for row, spans in secrets.spans(strings).items() if secrets else ():
            spans_by_row[row] += spans
        if len(
            terms := pa.concat_arrays(
                [broadcast_terms, joined_terms.flatten().cast(pa.string())]
            )
        ):
            word_spans = _WordSpans(strings, characters, spans_by_row)
            for word_index in np.flatnonzero(
                word_spans.words.among(terms) & word_spans.free
            ):
                row, span = word_spans.span(word_index)
                spans_by_row[row].append(span)
        return sort_and_mask_spans(
            strings,
            spans_by_row,
            (*IDENTIFIER_KINDS, *(secrets.kinds if secrets else ()), "term"),
            get_replacement,
        )

    input_columns = [F.col("text"), F.col("terms")]
    schema = f"spans {SPANS_TYPE}, sanitized STRING"
    masked_df = with_arrow_columns(
        input_df, input_columns, sanitize_batch, schema, passthrough.aliases
    )
    return masked_df.select(*passthrough.restored(), "spans", "sanitized")


def sanitize(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text: str = "text",
    secrets: SecretScanner | None = SecretScanner(),
) -> DataFrame:
    """Mask personal data and ``secrets`` in the ``text`` column, preserving all rows and columns."""

    def mask_text(df: DataFrame, keep: list[str]) -> DataFrame:
        return find_personal_data(
            df, policy, keep=keep, secrets=secrets
        ).withColumnRenamed("sanitized", "text")

    return transform_text_column(docs, text, mask_text)


class _WordSpans:
    """Code point offsets of the words in a chunk. ``free`` marks the words that do not overlap an identifier."""

    def __init__(
        self,
        strings: pa.Array,
        characters: np.ndarray,
        identifiers: Mapping[int, Sequence[Span]],
    ):
        texts = Texts.of(strings)
        self.words = Words.of(texts, characters)
        continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)
        byte_offsets = texts.offsets, self.words.starts, self.words.ends
        self.origins, self.starts, self.ends = (
            offsets - continuation_bytes.searchsorted(offsets)
            for offsets in byte_offsets
        )
        self.free = np.ones(len(self.starts), bool)
        for row, spans in identifiers.items():
            for span in spans:
                self.free[slice(*self.overlapping(row, span))] = False

    def overlapping(self, row: int, span: Span) -> tuple[int, int]:
        row_offset = self.origins[row]
        return self.ends.searchsorted(
            row_offset + span.start, "right"
        ), self.starts.searchsorted(row_offset + span.end)

    def span(self, word_index: int) -> tuple[int, Span]:
        row = int(self.words.firsts.searchsorted(word_index, "right")) - 1
        return row, Span(
            "term",
            int(self.starts[word_index] - self.origins[row]),
            int(self.ends[word_index] - self.origins[row]),
        )


def _find_identifiers_by_row(strings: pa.Array) -> dict[int, list[Span]]:
    return {
        row: list(find_identifiers(strings[row].as_py()))
        for row in prefilter_rows(strings, PREFILTER_PATTERN)
    }


def _deduplicate_texts(texts: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Return each distinct ``text`` with its document count (``docs``). Texts with a unique hash need no shuffle."""
    hashed_df = texts.withColumn("hash", F.xxhash64("text"))
    duplicate_hashes = materialize(
        hashed_df.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    doc_count = F.count("*").alias("docs")
    if 16 * duplicate_hashes.count() > broadcast_bytes:
        return texts.groupBy("text").agg(doc_count)
    unique_df = hashed_df.join(
        F.broadcast(duplicate_hashes), "hash", "left_anti"
    ).select("text", F.lit(1).cast("long").alias("docs"))
    return unique_df.unionByName(
        hashed_df.join(F.broadcast(duplicate_hashes), "hash", "left_semi")
        .groupBy("text")
        .agg(doc_count)
    )


def _extract_term_stats(
    strings: pa.Array, docs: pa.Array, characters: np.ndarray, policy: DisclosurePolicy
) -> Iterator[pa.RecordBatch]:
    """Yield one row per ``term`` with its ``texts`` count, and one row per text containing ``entities`` with its ``terms``."""
    identifiers = _find_identifiers_by_row(strings)
    word_spans = _WordSpans(strings, characters, identifiers)
    words = word_spans.words
    is_protected = words.among(pa.array(policy.protected_terms, pa.string()))
    is_eligible = word_spans.free & ~is_protected
    row_offsets = lengths_to_offsets(is_eligible)[words.firsts]
    rows, terms, _ = Words(
        words.dictionary,
        words.terms[is_eligible],
        words.starts[is_eligible],
        words.ends[is_eligible],
        row_offsets,
    ).counts()
    yield _build_term_stats_batch(
        term=words.dictionary, texts=np.bincount(terms, minlength=len(words.dictionary))
    )

    entities = defaultdict(set)
    for row, spans in identifiers.items():
        row_text = strings[row].as_py()
        for span in spans:
            entities[row].add(normalize_identifier(span, row_text))
    for word_index in np.flatnonzero(is_protected):
        entities[word_spans.span(word_index)[0]].add(
            f"term:{words.dictionary[words.terms[word_index]].as_py()}"
        )
    if entities:
        entity_rows = sorted(entities)
        in_entity_row = np.isin(rows, entity_rows)
        offsets = np.append(
            rows[in_entity_row].searchsorted(entity_rows), in_entity_row.sum()
        ).astype(np.int32)
        yield _build_term_stats_batch(
            entities=[sorted(entities[row]) for row in entity_rows],
            terms=pa.ListArray.from_arrays(
                offsets, words.dictionary.take(terms[in_entity_row])
            ),
            docs=docs.take(entity_rows),
        )


def _build_term_stats_batch(**columns: Sequence) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            columns[column.name]
            if column.name in columns
            else pa.nulls(num_rows, column.type)
        )
        for column in _TERM_STATS_SCHEMA
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=_TERM_STATS_SCHEMA)


def _find_candidate_entities(
    mentions: DataFrame, total_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``entity`` with enough support, its ``prior``, and the maximum text count of a revealing term.

    The threshold requires ``p(c | t)`` to reach ``share = p(c) ** (1 - 1 / strictness)``. A term can co-occur in at most
    all of the entity's texts, which gives the bound ``most_texts``. Entities with identical sets of texts are revealed
    by the same terms, so they are deduplicated using a 128-bit digest.
    """
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in range(2))
    ).alias("digest")
    prior = (F.sum("docs") / total_docs).alias("prior")
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("texts"), F.sum("terms").alias("terms"), prior, digest
    )
    supported_df = entity_stats.where(F.col("texts") >= policy.min_documents)
    deduplicated_df = supported_df.groupBy("texts", "terms", "prior", "digest").agg(
        F.min("entity").alias("entity")
    )
    share = F.pow("prior", 1 - 1 / policy.strictness)
    max_term_texts = F.ceil(F.col("texts") / share)
    is_listed = should_use_posting_list(F.col("texts"), F.col("terms"), max_term_texts)
    return deduplicated_df.withColumns(
        {"share": share, "most_texts": max_term_texts, "is_listed": is_listed}
    ).drop("terms")


def _join_revealing_terms(input_df: DataFrame, revealing_df: DataFrame) -> DataFrame:
    """Add each text's revealing ``terms`` using joins. Used when there are too many terms to broadcast."""
    indexed_df = with_row_id(input_df)
    terms_df = with_distinct_terms(indexed_df, ["row"])
    matched_df = terms_df.select("row", F.explode("terms").alias("term")).join(
        revealing_df, "term", "left_semi"
    )
    return indexed_df.join(
        matched_df.groupBy("row").agg(F.collect_list("term").alias("terms")),
        "row",
        "left",
    )


def _find_safe_generalisations(
    revealing_df: DataFrame, policy: DisclosurePolicy
) -> dict[str, str]:
    """Map each term to its nearest broader term that is neither revealing nor protected, if one exists."""
    broader_terms = policy.broader_terms
    generalisations = {}
    if not broader_terms:
        return generalisations
    unsafe_terms = {
        row.term
        for row in revealing_df.where(
            F.col("term").isin(*broader_terms.values())
        ).collect()
    }
    unsafe_terms.update(policy.protected_terms)
    for term, ancestor in broader_terms.items():
        visited = {term}
        while ancestor in unsafe_terms and ancestor not in visited:
            visited.add(ancestor)
            ancestor = broader_terms.get(ancestor)
        if ancestor is not None and ancestor not in visited:
            generalisations[term] = ancestor
    return generalisations
