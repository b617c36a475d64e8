import random
import re
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_text, table
from tests.support import data_dir
from thermotel.llm import queries
from thermotel.llm.quality.classifier import features, train
from thermotel.llm.quality.rules import (
    default_rules,
    drop_low_quality,
    fit_label_model,
    judge,
)
from thermotel.llm.quality.statistics import with_statistics
from thermotel.llm.texts import CHUNK_BYTES


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways, selected by the seed."""
    words = generate_text(seed, 120).split()
    nav_menu = " | ".join(word for word in words if len(word) > 3)
    return [nav_menu, "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def reference_base_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a a a a a a",
        "x\n \nx\n \nx\r\n#<é>|",
        junk(2),
        generate_text(1, 60_000),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "ab "], k=size))
        for size in range(5, 200, 10)
    ]
    rows = collect_sorted_by_id(with_statistics(table(spark, texts), keep=["doc_id"]))
    assert [tuple(row[1:6]) for row in rows] == [
        reference_base_counts(text or "") for text in texts
    ]


def test_vowelless_count_includes_only_lowercase_latin_words(spark):
    texts = [
        None,
        "xkcd\tbrrr,\nhmmm",
        "strength rhythm nth HTML schön взгляд 漢字かな",
        "q" * 100_000,
    ]
    assert [
        row.n_vowelless_words
        for row in collect_sorted_by_id(with_statistics(table(spark, texts)))
    ] == [0, 3, 0, 1]


def test_em_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.95, 0.7, 0.85])
    accuracy_on_junk = np.array([0.6, 0.9, 0.8, 0.75, 0.5])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(
        spark.createDataFrame(votes.tolist(), list("abcde")),
        min_on_good=0.5,
        max_on_junk=0.99,
    )
    assert [model.good_share, *model.on_good, *model.on_junk] == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_junk], abs=0.03
    )


def test_rejects_low_quality_text_but_keeps_prose_failing_one_rule(spark):
    clean_texts = [
        *(generate_text(seed, 12 + 5 * seed) for seed in range(60)),
        generate_text(99, 200).replace(".", ""),
    ]
    junk_texts = [
        *map(junk, range(12)),
        None,
        "",
        "too short",
        generate_text(1, 30) + f" {generate_text(2, 10)}" * 2,
    ]
    rows = collect_sorted_by_id(judge(table(spark, [*clean_texts, *junk_texts])))
    assert [row.kept for row in rows] == [True] * len(clean_texts) + [False] * len(
        junk_texts
    )
    assert [row.base_failed for row in rows[len(clean_texts) :]] == [False] * 12 + [
        True
    ] * 4


def test_quality_equals_posterior_of_converged_label_model(spark):
    scored_df = judge(
        table(
            spark,
            [
                *(generate_text(seed, 12 + 5 * seed) for seed in range(40)),
                *map(junk, range(12)),
            ],
        )
    )
    vote_columns = [rule.alias(name) for name, rule in default_rules().items()]
    model = fit_label_model(scored_df.select(*vote_columns))
    results = np.array(scored_df.select("quality", *vote_columns).collect())
    quality, votes = results[:, 0], results[:, 1:]

    def likelihood(accuracies, correct_vote):
        return np.where(
            votes == 0,
            1,
            np.where(votes == correct_vote, accuracies, 1 - np.array(accuracies)),
        ).prod(axis=1)

    joint_good = model.good_share * likelihood(model.on_good, 1)
    joint_junk = (1 - model.good_share) * likelihood(model.on_junk, -1)
    assert quality == pytest.approx(joint_good / (joint_good + joint_junk))
    assert model.good_share == pytest.approx(
        (quality.sum() + 1) / (len(quality) + 2), abs=1e-4
    )


@pytest.mark.parametrize(
    ("make", "kept"), [(lambda seed: generate_text(seed, 15 + 7 * seed), 30), (junk, 0)]
)
def test_single_class_corpus_is_entirely_kept_or_dropped(spark, make, kept):
    assert (
        drop_low_quality(table(spark, [make(seed) for seed in range(30)])).count()
        == kept
    )


def test_statistics_plan_has_no_python_udfs_or_shuffles(spark):
    plan = with_statistics(
        spark.range(1).select(F.col("id").cast("string").alias("text"))
    )._jdf.queryExecution()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan.executedPlan().toString())


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    texts = [generate_text(seed, 20 + seed) for seed in range(40)] + [
        generate_text(seed, 30) + " $" * (seed % 3) for seed in range(20)
    ]
    stats_df = with_statistics(table(spark, texts)).withColumn(
        "quality", (F.col("doc_id") < 40).cast("int")
    )
    x = np.array(
        [
            row.x
            for row in collect_sorted_by_id(
                stats_df.select("doc_id", F.array(*features()).alias("x"))
            )
        ]
    )
    class_samples = [x[40:], x[:40]]
    variances = x.var(axis=0) + 1e-6
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 60
    )
    log_densities = []
    for samples in class_samples:
        blended_cov = 0.6 * np.cov(samples.T, bias=True) + 0.4 * pooled_cov
        shrunk_cov = 0.7 * blended_cov + np.diag(
            (0.3 * np.mean(np.diag(blended_cov) / variances) + 1e-6) * variances
        )
        centered = x - samples.mean(axis=0)
        mahalanobis_sq = (centered * np.linalg.solve(shrunk_cov, centered.T).T).sum(
            axis=1
        )
        log_densities.append(
            np.log(len(samples) + 1)
            - (mahalanobis_sq + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    scores = [
        row.score
        for row in collect_sorted_by_id(
            train(stats_df, pooling=0.4, sphering=0.3).score(stats_df)
        )
    ]
    assert scores == pytest.approx(
        1 / (1 + np.exp(log_densities[0] - log_densities[1])), abs=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([None, 7], 0.5), ([1, 1], 0.75), ([0, 1], 0.5)]
)
def test_insufficient_training_data_falls_back_to_prior(spark, labels, score):
    stats_df = with_statistics(table(spark, [None, ""], labels))
    assert [
        row.score for row in train(stats_df, "doc_id").score(stats_df).collect()
    ] == pytest.approx([score] * 2)


def test_classifier_and_rules_have_high_recall_on_held_out_labels(spark):
    sf_dir = data_dir("sf0.01")
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label")
    )
    classifier_df = (
        queries.quality_classifier(spark, sf_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    rules_df = queries.quality_rules(spark, sf_dir).withColumn(
        "predicted", F.col("kept").cast("int")
    )
    for predictions_df in (classifier_df, rules_df.join(labels_df, "doc_id")):
        recalls = (
            predictions_df.groupBy("label")
            .agg(F.avg((F.col("predicted") == F.col("label")).cast("int")))
            .collect()
        )
        assert len(recalls) == 2 and all(recall > 0.85 for _, recall in recalls)


def test_classifier_rejects_unseen_gibberish_and_accepts_long_prose(spark):
    sf_dir, rng = data_dir("sf0.01"), random.Random(0)
    labelled_df = queries.read_documents(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    )

    def generate_gibberish_sentence():
        words = (
            "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(2, 8)))
            for _ in range(10)
        )
        return " ".join(words).capitalize() + "."

    # Synthetic inputs: gibberish formatted as prose, and a long text of words sampled from the high-quality documents.
    gibberish_texts = [
        " ".join(generate_gibberish_sentence() for _ in range(count))
        for count in (3, 30, 300)
    ]
    words = " ".join(
        row.text for row in collect_sorted_by_id(labelled_df.where("quality = 1"))
    ).split(" ")
    long_text = " ".join(rng.choices(words, k=700_000))
    scored_df = train(with_statistics(labelled_df)).score(
        with_statistics(table(spark, [*gibberish_texts, long_text]), keep=["doc_id"])
    )
    assert len(long_text) > CHUNK_BYTES and [
        row.score >= 0.5 for row in collect_sorted_by_id(scored_df)
    ] == [False, False, False, True]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    sf_dir = data_dir("sf0.001")
    shutil.copy(f"{sf_dir}/documents.parquet", tmp_path)
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        collect_sorted_by_id(queries.quality_classifier(spark, path))
        for path in (sf_dir, str(tmp_path))
    )
    assert [row.score for row in after] == pytest.approx([row.score for row in before])
