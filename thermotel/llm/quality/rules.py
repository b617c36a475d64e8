"""Quality filtering by weak supervision, which combines the votes of several rules and needs no labels.

Each rule accepts a document, rejects it or abstains. Assuming the rules are conditionally independent given a latent
good-or-junk label, expectation-maximisation estimates each rule's accuracy on good documents and on junk
(Dawid and Skene, 1979). A document is kept if its posterior probability of being good meets a threshold.

Spark counts the distinct vote patterns over the whole corpus. There are at most 3 ** rules of them regardless of
corpus size, and the fit needs only these counts. All per-document logic is a column expression.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import sum_columns
from thermotel.llm.quality.statistics import STATISTICS, share, with_statistics
from thermotel.llm.texts import Carried, named
from thermotel.sources.scratch import materialize

ACCEPT, ABSTAIN, REJECT = 1, 0, -1
# Limits the table of vote patterns to 531,441 rows.
MAX_RULES = 12

_OUTPUT_COLUMNS = ("base_failed", "quality", "kept")
# The prior's weight as a pseudo-count of documents, and the prior accuracies on good documents and on junk.
_PRIOR_WEIGHT = 10.0
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_JUNK = 0.6
_MAX_ACCURACY_ON_GOOD = 0.999


def vote(reject: Column, accept: Column) -> Column:
    return F.when(reject, REJECT).when(accept, ACCEPT).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return the default vote expressions over ``STATISTICS``. Each rule abstains between its two thresholds."""

    def at_most(
        value: Column, accept_threshold: float, reject_threshold: float
    ) -> Column:
        return vote(value > reject_threshold, value <= accept_threshold)

    def at_least(
        value: Column, accept_threshold: float, reject_threshold: float
    ) -> Column:
        return vote(value < reject_threshold, value >= accept_threshold)

    word_length = share("word_chars", "n_words")
    sentence_length = share("n_words", "n_stops")
    return {
        "length": at_least(F.col("n_words"), 50, 10),
        "symbols": at_most(share("n_symbols", "n_words"), 0.02, 0.1),
        "punctuation": at_most(share("n_punctuation", "n_words"), 0.35, 0.5),
        "capitals": at_most(share("n_capitals", "word_chars"), 0.1, 0.3),
        "exclamations": at_most(share("n_exclamations", "n_words"), 0.02, 0.2),
        "repeated_words": at_most(share("n_repeat_words", "n_words"), 0.05, 0.2),
        "repeated_lines": at_most(share("n_dup_lines", "n_lines"), 0.1, 0.3),
        "vocabulary": at_least(
            F.col("n_distinct_words") / F.sqrt(F.col("n_words") + 1), 4, 2
        ),
        "function_words": at_least(share("n_short_words", "n_words"), 0.2, 0.08),
        "word_length": vote(~word_length.between(3, 10), word_length.between(3.5, 8)),
        "sentences": vote(
            ~sentence_length.between(2, 80), sentence_length.between(4, 40)
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good documents and on junk."""

    good_share: float
    on_good: tuple[float, ...]
    on_junk: tuple[float, ...]

    def weights(self) -> list[dict[int, float]]:
        """Return, for each rule, each vote's contribution to the log odds that a document is good."""
        return [
            {
                ACCEPT: math.log(good / (1 - junk)),
                ABSTAIN: 0.0,
                REJECT: math.log((1 - good) / junk),
            }
            for good, junk in zip(self.on_good, self.on_junk)
        ]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Sequence[Column]) -> Column:
        terms = (
            F.when(vote_col == ACCEPT, weight[ACCEPT])
            .when(vote_col == REJECT, weight[REJECT])
            .otherwise(0.0)
            for vote_col, weight in zip(votes, self.weights())
        )
        return 1 / (1 + F.exp(-(sum_columns(terms) + self.prior_log_odds)))


def fit_label_model(
    votes_df: DataFrame,
    min_on_good: float = 0.95,
    max_on_junk: float = 0.9,
    max_iterations: int = 200,
) -> LabelModel:
    """Estimate rule accuracies from a DataFrame with one vote column per rule. Empty input returns the prior.

    The two accuracy bounds assume that a rule rarely rejects good text and that no rule catches all junk. They
    identify the "good" class: without them, the largest cluster in an all-junk corpus would be treated as good.
    """
    num_rules = len(votes_df.columns)
    if not 0 < num_rules <= MAX_RULES:
        raise ValueError(f"the label model takes 1 to {MAX_RULES} rules")
    count_rows = votes_df.groupBy(*map(named, votes_df.columns)).count().collect()
    pattern_counts = sorted(
        (tuple(rule_vote or ABSTAIN for rule_vote in row[:-1]), row[-1])
        for row in count_rows
    )
    model = LabelModel(
        0.5, (_PRIOR_ON_GOOD,) * num_rules, (_PRIOR_ON_JUNK,) * num_rules
    )
    for _ in range(max_iterations):
        model, previous = (
            _em_step(model, pattern_counts, min_on_good, max_on_junk),
            model,
        )
        if (
            math.dist(
                model.on_good + model.on_junk, previous.on_good + previous.on_junk
            )
            < 1e-7
        ):
            break
    return model


def _em_step(
    model: LabelModel,
    pattern_counts: Sequence[tuple[tuple[int, ...], int]],
    min_on_good: float,
    max_on_junk: float,
) -> LabelModel:
    weights = model.weights()
    good, junk = (
        [dict.fromkeys((ACCEPT, ABSTAIN, REJECT), 0.0) for _ in weights]
        for _ in range(2)
    )
    for votes, num_docs in pattern_counts:
        log_odds = model.prior_log_odds + sum(
            weight[rule_vote] for weight, rule_vote in zip(weights, votes)
        )
        expected_good = num_docs / (1 + math.exp(-log_odds))
        for rule_index, rule_vote in enumerate(votes):
            good[rule_index][rule_vote] += expected_good
            junk[rule_index][rule_vote] += num_docs - expected_good

    def accuracy(
        counts: Mapping[int, float],
        correct_vote: int,
        prior: float,
        lower: float,
        upper: float,
    ) -> float:
        estimate = (counts[correct_vote] + _PRIOR_WEIGHT * prior) / (
            counts[ACCEPT] + counts[REJECT] + _PRIOR_WEIGHT
        )
        return min(max(estimate, lower), upper)

    on_good = tuple(
        accuracy(counts, ACCEPT, _PRIOR_ON_GOOD, min_on_good, _MAX_ACCURACY_ON_GOOD)
        for counts in good
    )
    # Constrain each rule to be no worse than chance, which prevents label switching between the two classes.
    on_junk = tuple(
        accuracy(counts, REJECT, _PRIOR_ON_JUNK, 1 - p, max_on_junk)
        for counts, p in zip(junk, on_good)
    )
    good_total = sum(good[0].values())
    junk_total = sum(junk[0].values())
    return LabelModel(
        (good_total + 1) / (good_total + junk_total + 2), on_good, on_junk
    )


def judge(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the text statistics, ``base_failed``, the posterior ``quality``, and ``kept``.

    Regardless of the votes, a text fails if it has fewer than 10 words (including null and empty texts) or over 20%
    of its words are in repeated windows. Any other text is kept if its quality is at least ``threshold``.
    """
    votes = list((rules or default_rules()).values())
    passthrough = Carried.of(docs, keep, (*STATISTICS, *_OUTPUT_COLUMNS))
    input_df = docs.select(named(text).alias("text"), *passthrough.hidden())
    stats_df = materialize(
        with_statistics(input_df, keep=passthrough.aliases).select(
            *passthrough.aliases, *STATISTICS
        ),
        "zstd",
    )
    model = fit_label_model(
        stats_df.select(
            *(vote_col.alias(f"vote_{i}") for i, vote_col in enumerate(votes))
        )
    )
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    scored_df = stats_df.withColumns(
        {"base_failed": base_failed, "quality": model.posterior(votes)}
    )
    is_kept = ~F.col("base_failed") & (F.col("quality") >= threshold)
    return scored_df.select(
        *passthrough.restored(),
        *STATISTICS,
        "base_failed",
        "quality",
        is_kept.alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that :func:`judge` keeps, with only their original columns."""
    passthrough = Carried.of(docs, None)
    text_alias = passthrough.aliases[
        [name.lower() for name in passthrough.names].index(text.lower())
    ]
    scored_df = judge(
        docs.select(*passthrough.hidden()), threshold=threshold, text=text_alias
    )
    return scored_df.filter("kept").select(*passthrough.restored())
