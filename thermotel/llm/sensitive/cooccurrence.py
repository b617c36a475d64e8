"""Term-entity co-occurrence counts for every pair that could meet the minimum overlap.

Pairing every term in a text with every entity would be quadratic for texts such as staff lists or directories.
Instead, a rare entity carries its posting list (the texts containing it) and is joined to a term on only a few of the
term's texts. If the entity may be absent from m of them, it must appear in at least one of any m + 1, so the m + 1
with the fewest entities are probed (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). The two posting lists are
intersected right after the join, so no pairs are shuffled.

A frequent entity's posting list is too long for this, so its pairs are counted by aggregation. Both methods are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.operators.skew import salted_many_to_many_join
from thermotel.sources.scratch import materialize

MAX_LISTED_TEXTS = 10_000
# This many posting list entries cost about as much as aggregating one pair.
_NUMBERS_PER_PAIR = 4

_RESULT_COLUMNS = ("term", "term_texts", "prior", "together")


def should_use_posting_list(
    text_count: Column, pair_count: Column, max_term_texts: Column
) -> Column:
    """Check that copying an entity's posting list to its texts is cheaper than counting pairs, and term lists are bounded."""
    return (max_term_texts <= MAX_LISTED_TEXTS) & (
        text_count <= _NUMBERS_PER_PAIR * pair_count / text_count
    )


def count_cooccurrences(terms_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Return ``term``, ``term_texts``, the entity's ``prior``, and the number of texts containing both (``together``).

    ``terms_df`` has one record per text (``row``) and ``term``, with the term's text count (``term_texts``) and the
    minimum overlap for it to reveal an entity (``needed``). ``entities_df`` has one record per ``row`` and ``entity``,
    with its ``prior``, whether it uses a posting list (``is_listed``), and the maximum text count of a term that can
    reveal it (``most_texts``). The result may contain duplicate pairs, which have the same count.
    """
    is_listed = F.col("is_listed")
    pairs = salted_many_to_many_join(
        terms_df, entities_df.filter(~is_listed), "row", ["term"]
    ).filter(_is_within_frequency_limit())
    pair_counts = pairs.groupBy("term", "term_texts", "entity", "prior").agg(
        F.count("*").alias("together")
    )
    return pair_counts.select(*_RESULT_COLUMNS).union(
        _count_by_intersection(terms_df, entities_df.filter(is_listed)).select(
            *_RESULT_COLUMNS
        )
    )


def _count_by_intersection(terms_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    bitmask = F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash("row").bitwiseAND(63)
        )
    )
    entity_counts = entities_df.groupBy("row").agg(
        F.count("*").alias("crowd"), F.max("most_texts").alias("most_texts")
    )
    rows_by_entity_count = F.sort_array(F.collect_list(F.struct("crowd", "row")))["row"]
    probes = materialize(
        terms_df.join(entity_counts, "row")
        .filter(_is_within_frequency_limit())
        .groupBy("term", "term_texts", "needed")
        .agg(rows_by_entity_count.alias("term_rows"), bitmask.alias("term_mask"))
        .withColumn("spare", (F.size("term_rows") - F.col("needed")).cast("int"))
        .filter(F.col("spare") >= 0)
        .withColumn(
            "row", F.explode(F.slice("term_rows", F.lit(1), F.col("spare") + 1))
        )
    )

    posting_lists = entities_df.groupBy("entity").agg(
        F.collect_list("row").alias("entity_rows"), bitmask.alias("entity_mask")
    )
    probed_entities = entities_df.join(
        probes.select("row").distinct(), "row", "left_semi"
    ).join(posting_lists, "entity")
    # Each bit set only in the term's mask implies a text without the entity. This prunes most pairs before the intersection.
    min_misses = F.bit_count(
        F.col("term_mask").bitwiseAND(F.bitwise_not("entity_mask"))
    )
    pairs = salted_many_to_many_join(
        probes, materialize(probed_entities), "row", ["term"]
    )
    candidates = pairs.filter(
        _is_within_frequency_limit() & (min_misses <= F.col("spare"))
    )
    return candidates.withColumn(
        "together", F.size(F.array_intersect("term_rows", "entity_rows")).cast("long")
    )


def _is_within_frequency_limit() -> Column:
    return F.col("term_texts") <= F.col("most_texts")
