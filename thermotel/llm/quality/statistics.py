"""Per-document text statistics, computed with built-in Spark functions and without a shuffle."""

from collections.abc import Sequence
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.llm.texts import Carried, named

WINDOW_WORDS = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_stops",
    "n_exclamations",
)
# Listed separately because they need an extra pass over the text, which Spark prunes unless they are selected.
LETTER_STATISTICS = ("n_vowelless_words",)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_VOWELLESS_WORD_PATTERN = r" [bcdfghjklmnpqrstvwxz]{4,}+(?![\p{L}\p{M}])"


def with_statistics(
    docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the bigint columns in ``STATISTICS`` and ``LETTER_STATISTICS``. All are 0 for a null or empty text.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. ``n_dup_lines`` counts
    lines equal to an earlier line. ``n_repeat_words`` counts words in any five-word window that occurs more than
    once, including its first occurrence. Short words have two or three characters, like most function words in many
    languages. Vowelless words start with four or more lower-case Latin consonants not followed by another letter,
    which excludes acronyms and other scripts.
    """
    stat_names = (*STATISTICS, *LETTER_STATISTICS)
    passthrough = Carried.of(docs, keep, stat_names)
    text_col, words, hashes, lines, marks = map(
        F.col, ("text", "words", "hashes", "lines", "marks")
    )
    # Splitting on a single literal character avoids a regular expression and takes a third of the time.
    normalized_text = F.regexp_replace(text_col, r"[\x09-\x0D]", " ")
    tokens = F.split(normalized_text, " ")
    # Explicitly listed characters use a lookup table, so strip most of the text before testing Unicode classes.
    uncommon_chars = F.regexp_replace(text_col, f"[{ascii_lowercase} ]+", "")
    # Each array is a separate column referenced at least twice. Otherwise Spark would recompute it per element.
    tokenized_df = docs.select(
        F.coalesce(named(text), F.lit("")).alias("text"), *passthrough.hidden()
    ).withColumns(
        {
            "words": F.array_remove(tokens, ""),
            "word_chars": F.length(normalized_text) - (F.size(tokens) - 1),
            "n_vowelless_words": F.regexp_count(
                F.concat(F.lit(" "), normalized_text), F.lit(_VOWELLESS_WORD_PATTERN)
            ),
            "lines": F.filter(
                F.split(text_col, "\n"),
                lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]"),
            ),
            # Keep only the few characters that aren't lower-case letters or whitespace, so counting them is cheap.
            "marks": F.regexp_replace(
                uncommon_chars,
                rf"[{_WHITESPACE_CHARS}\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]+",
                "",
            ),
        }
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(marks, f"[^{char_class}]+", ""))

    counts_df = tokenized_df.withColumn(
        "hashes", F.transform(words, lambda word: F.xxhash64(word))
    ).select(
        *passthrough.aliases,
        _window_hashes(hashes).alias("windows"),
        F.size(words).alias("n_words"),
        "word_chars",
        count_chars("#*$%&|<>").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        F.size(lines).alias("n_lines"),
        F.size(F.array_distinct(words)).alias("n_distinct_words"),
        F.size(F.filter(words, lambda word: F.length(word).isin(2, 3))).alias(
            "n_short_words"
        ),
        count_chars(r"\p{Lu}").alias("n_capitals"),
        count_chars(r"\p{N}").alias("n_digits"),
        count_chars(r"\p{P}\p{S}").alias("n_punctuation"),
        count_chars(".!?。").alias("n_stops"),
        count_chars("!").alias("n_exclamations"),
        "n_vowelless_words",
    )
    return _with_repeated_words(counts_df).select(
        *passthrough.restored(), *(F.col(name).cast("long") for name in stat_names)
    )


def share(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 for an empty text."""
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def _window_hashes(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )
    return F.when(F.size(words) >= WINDOW_WORDS, hashes)


def _with_repeated_words(counts_df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by repeated windows.

    Scans the windows in order, with a cursor into those that occur only once. Any other window is a repeat and adds
    the words not already covered by an earlier repeat.
    """
    windows = F.col("windows")
    sorted_windows = F.col("ordered")
    unique_windows = F.col("singles")
    duplicate_windows = F.filter(
        sorted_windows, lambda window, i: window == F.get(sorted_windows, i - 1)
    )

    def make_state(
        unique_index: Column, uncovered_words: Column, covered_words: Column
    ) -> Column:
        return F.struct(
            unique_index.alias("passed"),
            uncovered_words.alias("fresh"),
            covered_words.alias("covered"),
        )

    def update_state(acc: Column, window: Column) -> Column:
        if_unique = make_state(acc.passed + 1, acc.fresh + 1, acc.covered)
        if_repeated = make_state(
            acc.passed, F.lit(1), acc.covered + F.least(acc.fresh, F.lit(WINDOW_WORDS))
        )
        return F.when(window == F.get(unique_windows, acc.passed), if_unique).otherwise(
            if_repeated
        )

    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    final_state = F.aggregate(
        windows, make_state(F.lit(0), F.lit(WINDOW_WORDS), F.lit(0)), update_state
    )
    return (
        counts_df.withColumn("ordered", F.when(has_repeats, F.sort_array(windows)))
        .withColumn("singles", F.array_except(windows, duplicate_windows))
        .withColumn(
            "n_repeat_words",
            F.when(unique_windows.isNotNull(), final_state.covered).otherwise(0),
        )
    )
