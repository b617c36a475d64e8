"""Find texts that differ by one inserted, deleted or replaced character, without comparing all pairs.

Both searches use symmetric deletion: two such texts become equal when at most one character is deleted from
each. An equi-join or group-by on those deletion variants therefore finds every match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.text import explode_char_positions, remove_char_at
from thermotel.operators.skew import repartition_without_coalescing


def find_one_edit_pairs(texts: DataFrame, other_texts: DataFrame) -> DataFrame:
    """Return the pairs (``text``, ``other_text``) within edit distance 1, from two tables of distinct ``text``.

    Only hashes go through the large join, so a long text costs 16 bytes per character. A hash collision
    only adds a false positive, which the final Levenshtein check removes.
    """

    def hash_deletion_variants(df: DataFrame, key_column: str) -> DataFrame:
        keyed = repartition_without_coalescing(
            df.select("text", F.xxhash64("text").alias(key_column)), key_column
        )
        positions = keyed.withColumn("position", explode_char_positions("text"))
        # Deleting any character of a run such as "ll" gives the same variant, so only delete the last one.
        is_run_end = F.substring("text", "position", 1) != F.substring(
            "text", F.col("position") + 1, 1
        )
        positions = positions.filter(
            is_run_end | (F.col("position") > F.length("text"))
        )
        return positions.select(
            key_column, F.xxhash64(remove_char_at("text", "position")).alias("form")
        )

    candidates = hash_deletion_variants(texts, "key").join(
        hash_deletion_variants(other_texts, "other_key"), "form"
    )
    return (
        candidates.select("key", "other_key")
        .distinct()
        .join(texts.select("text", F.xxhash64("text").alias("key")), "key")
        .join(
            other_texts.select(
                F.col("text").alias("other_text"), F.xxhash64("text").alias("other_key")
            ),
            "other_key",
        )
        .filter(F.levenshtein("text", "other_text", 1) >= 0)
        .select("text", "other_text")
    )


def group_one_edit_matches(texts: DataFrame) -> DataFrame:
    """Return rows (``text``, ``family``) such that two distinct texts share a family iff they are one edit apart.

    A ``family`` is a pattern with a wildcard at one position that matches zero or one character. It
    represents all pairs of its members without enumerating them. Texts without a near match are omitted.
    """
    text, position = F.col("text"), F.col("position")
    positions = texts.select(text, explode_char_positions(text).alias("position"))
    # The wildcard replaces the character at this position or is inserted before it; past the end, only insertion applies.
    remainder = F.explode(
        F.array(
            text, F.when(position <= F.length(text), remove_char_at(text, position))
        )
    )
    patterns = positions.select(text, position, remainder.alias("rest")).filter(
        F.col("rest").isNotNull()
    )
    patterns = patterns.withColumn("form", F.xxhash64(position, "rest"))
    shared_hashes = (
        patterns.groupBy("form").count().filter(F.col("count") > 1).select("form")
    )
    pattern_key = F.concat_ws(":", position, "rest")
    return patterns.join(shared_hashes, "form", "left_semi").select(
        text, pattern_key.alias("family")
    )
