"""Five-stage pipeline that turns raw documents into packed training sequences.

Quality filtering runs first, so a low-quality document is never retained as the representative of a duplicate group.
Near-duplicate removal runs before substring deduplication, which would otherwise erase every copy of a page. PII and
secrets are redacted just before packing, once the text is final.

Quality is evaluated once, on the original text. A document that later stages reduce to a few words or an empty string
is retained, and its remaining text is packed. Every stage processes the full text, regardless of length.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.llm.dedup.repeats import remove_repeats
from thermotel.llm.dedup.simhash import drop_near_duplicates
from thermotel.llm.quality.rules import drop_low_quality
from thermotel.llm.queries import TOKENIZER_FILE, read_documents
from thermotel.llm.sensitive.disclosure import sanitize
from thermotel.llm.tokens.packing import pack
from thermotel.llm.tokens.vocabulary import load_vocabulary
from thermotel.sources.scratch import materialize_step, shuffle_cleanup_enabled

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are likely low quality, including those with null or empty text."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Exact duplicate rows also form a group."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every copy of repeated substrings of 200 bytes or more. All rows are kept; null text becomes empty."""
    return _refresh_n_chars(remove_repeats(docs))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, identifiers and terms that disclose them. All rows are kept; null text becomes empty."""
    return _refresh_n_chars(sanitize(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the pieces of 1,024-token sequences with their token IDs. Null or empty text yields only the separator."""
    pieces = pack(docs, load_vocabulary(TOKENIZER_FILE))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    with shuffle_cleanup_enabled(spark):
        for _, stage in STAGES:
            docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
