"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "one",
    "Two  words",
    "it's 'll we've'd ''s don'T\n'm '",
    "naïve Ünïcödé 漢字かな 🙂🙂  x　　y  \x85z \x1c\x00 ٣٤ ½",
    "a<|endoftext|> b <|endoftext|><|endoftext|>'s  <|endoftext",
    "|>ends in blanks  \n ",
    "a" * 5_000,
    "ab " * 3_000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences that mix frequent stop words with mostly rare pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu va we xo yi zu an el ir".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "is", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    sentences = []
    while n_words > 0:
        sentence_length = min(rng.randint(6, 16), n_words)
        sentences.append(
            " ".join(generate_word() for _ in range(sentence_length)).capitalize()
            + "."
            + rng.choice("  \n")
        )
        n_words -= sentence_length
    return "".join(sentences).strip()


def table(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "doc_id BIGINT, text STRING"
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
