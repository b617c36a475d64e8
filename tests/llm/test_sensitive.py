"""All addresses, numbers and credentials in this module are synthetic test data."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_text, table
from thermotel.llm.sensitive import credentials, identifiers
from thermotel.llm.sensitive.credentials import (
    find_secrets,
    find_pattern_secrets,
    sliding_window_entropies,
)
from thermotel.llm.sensitive.disclosure import (
    DisclosurePolicy,
    find_personal_data,
    find_revealing_terms,
    sanitize,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(digits):
    return (
        sum([*digits[::-2], *(2 * n - 9 if n > 4 else 2 * n for n in digits[-2::-2])])
        % 10
        == 0
    )


REFERENCE_IDENTIFIER_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match[0])) <= 19
        and is_luhn_valid(extract_digits(match[0])),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match[0])) <= 15,
    ),
}
REFERENCE_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def reference_spans(patterns, text):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in patterns.items()
        for m in re.finditer(pattern, text)
        if is_valid(m)
    ]


def text_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=25).map("".join)


@settings(max_examples=1_000, deadline=None)
@given(
    text_strategy(
        *"a_@.. -+(é01", "b.c", "255", "256", "1.2.", "0000", "4111 1111", "+1 555"
    )
)
def test_identifiers_match_reference_patterns(text):
    expected = reference_spans(REFERENCE_IDENTIFIER_PATTERNS, text)
    assert list(identifiers.find_identifiers(text)) == expected
    assert re.search(identifiers.PREFILTER_PATTERN, text) or not expected


@settings(max_examples=1_000, deadline=None)
@given(
    text_strategy(
        *"=: '\"é",
        "ToKen",
        "api_key",
        "ſecret",
        "AKIA",
        "Q7Q7Q7Q7",
        "0123abcdef00",
        "x.",
    )
)
def test_pattern_secrets_match_reference_patterns(text):
    assert list(find_pattern_secrets(text)) == reference_spans(
        REFERENCE_SECRET_PATTERNS, text
    )


def test_long_character_runs_are_scanned_in_linear_time():
    assert not list(
        identifiers.find_identifiers(
            "a" * 500_000 + " @ " + "1" * 500_000 + " 1.1.1." + "9" * 5_000
        )
    )


def test_masks_identifiers_by_code_point_offset_and_leaves_clean_texts_unchanged(spark):
    text = "🙂 Ann.Lee@mail.example.com, 10.0.0.7 é 4111-1111-1111-1111; +1 (555) 010-9999 or 300.1.1.1"
    rows = collect_sorted_by_id(
        find_personal_data(
            table(spark, [text, *EDGE_CASE_TEXTS, generate_text(1, 200)])
        )
    )
    assert [tuple(span) for span in rows[0].spans] == reference_spans(
        REFERENCE_IDENTIFIER_PATTERNS, text
    )
    assert rows[0].sanitized == "🙂 [EMAIL], [IP] é [CARD]; [PHONE] or 300.1.1.1"
    assert all(not row.spans and row.sanitized == (row.text or "") for row in rows[1:])


def make_clinic_corpus():
    mentions = [f"The Zorblat{' and' * n} of ann@example.com is in." for n in range(4)]
    duplicates = ["The quux of bob@example.com is in."] * 30
    return [
        *mentions,
        "Ask é Zorblat.",
        *duplicates,
        "A quux is rare.",
        *(generate_text(seed, 60) for seed in range(64)),
    ]


def test_disclosure_is_pmi_over_information_content_and_duplicates_count_once(spark):
    actual = dict(
        find_revealing_terms(
            table(spark, make_clinic_corpus()), DisclosurePolicy(strictness=1.2)
        ).collect()
    )
    assert actual == pytest.approx(
        {"zorblat": math.log((4 / 5) / (4 / 100)) / -math.log(4 / 100)}
    )


@pytest.mark.parametrize("broadcast_bytes", [1_000, 0])
def test_revealing_term_is_generalized_even_in_texts_without_the_entity(
    spark, broadcast_bytes
):
    policy = DisclosurePolicy(
        ("asthma",), {"zorblat": "asthma", "asthma": "illness"}, strictness=1.2
    )
    texts = [*make_clinic_corpus(), "Asthma is rare."]
    rows = collect_sorted_by_id(
        find_personal_data(table(spark, texts), policy, broadcast_bytes=broadcast_bytes)
    )
    assert rows[0].sanitized == "The illness of [EMAIL] is in."
    assert (rows[4].sanitized, [tuple(span) for span in rows[4].spans]) == (
        "Ask é illness.",
        [("term", 6, 13)],
    )
    assert [row.sanitized for row in rows[35:]] == [*texts[35:-1], "illness is rare."]


def test_removes_terms_that_reveal_a_protected_term(spark):
    texts = [
        "the inhaler is for asthma",
        "asthma and the inhaler",
        "the rest is for you and me",
    ]
    rows = collect_sorted_by_id(
        sanitize(table(spark, texts), DisclosurePolicy(("asthma",)))
    )
    assert [row.text for row in rows] == [
        "the [REMOVED] is for [REMOVED]",
        "[REMOVED] and the [REMOVED]",
        texts[2],
    ]


def make_letters(count):
    """Return synthetic letters with a name in the greeting and an email address at least 200 words later."""
    return [f"To Zorblat. {'the ' * (200 + n)}ann@example.com" for n in range(count)]


def test_revealing_term_is_detected_at_any_distance_from_entity(spark):
    texts = [
        *make_letters(50),
        *(f"To the {generate_text(seed, 30)}" for seed in range(50)),
    ]
    rows = collect_sorted_by_id(sanitize(table(spark, texts)))
    expected = [
        text.replace("Zorblat", "[REMOVED]").replace("ann@example.com", "[EMAIL]")
        for text in texts
    ]
    assert [row.text for row in rows] == expected


@pytest.mark.parametrize(
    "strictness, min_documents, broadcast_bytes, listed",
    [(1.01, 2, 1 << 20, 5), (1.6, 1, 0, 20)],
)
def test_pruned_cooccurrence_matches_brute_force(
    spark, monkeypatch, strictness, min_documents, broadcast_bytes, listed
):
    monkeypatch.setattr("thermotel.llm.sensitive.cooccurrence.MAX_LISTED_TEXTS", listed)
    rng, texts = random.Random(1), []
    for _ in range(200):
        person_id = rng.randrange(40)
        words = [
            f"name{person_id if rng.random() < 0.9 else 0}",
            *(f"w{rng.randrange(400)}" for _ in range(15)),
        ]
        emails = [
            f"p{person_id}@example.com",
            f"q{person_id // 2}@example.com",
            f"r{person_id}@example.com",
        ]
        texts += [" ".join(words + emails[: rng.choice([0, 1, 3, 3, 3])])] * rng.choice(
            [1, 1, 1, 4]
        )
    policy = DisclosurePolicy(strictness=strictness, min_documents=min_documents)
    terms_df = find_revealing_terms(
        table(spark, texts), policy, broadcast_bytes=broadcast_bytes
    )
    expected = brute_force_associations(texts, policy)
    assert expected and dict(terms_df.collect()) == pytest.approx(expected)


def brute_force_associations(texts, policy):
    all_docs = [set(text.split()) for text in texts]
    distinct_docs = [set(text.split()) for text in set(texts)]
    doc_freqs = Counter(word for words in all_docs for word in words)
    entities, terms = (
        [word for word in doc_freqs if ("@" in word) == is_entity]
        for is_entity in (True, False)
    )
    entity_matrix, term_matrix = (
        np.array([[word in words for words in distinct_docs] for word in vocab])
        for vocab in (entities, terms)
    )
    cooccurrences = term_matrix.astype(float) @ entity_matrix.T
    with np.errstate(divide="ignore"):
        priors = np.array([doc_freqs[entity] for entity in entities]) / len(texts)
        disclosures = 1 - np.log(
            cooccurrences / term_matrix.sum(axis=1, keepdims=True)
        ) / np.log(priors)
    max_disclosures = np.where(
        cooccurrences >= policy.min_documents, disclosures, 0
    ).max(axis=1)
    return {
        term: score
        for term, score in zip(terms, max_disclosures)
        if score >= 1 / policy.strictness
    }


def test_shuffle_size_scales_linearly_with_length_of_overlapping_staff_lists(spark):
    def get_total_shuffle_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    shuffle_bytes = []
    for length in (200, 400):
        rng, bytes_before = random.Random(4), get_total_shuffle_bytes()
        staff_lists = (rng.sample(range(8 * length), length) for _ in range(100))
        texts = [
            " ".join(
                f"name{n} " + f"p{n}@example.com" * (rng.random() < 0.97)
                for n in staff_ids
            )
            for staff_ids in staff_lists
        ]
        assert dict(
            find_revealing_terms(table(spark, texts)).collect()
        ) == pytest.approx(brute_force_associations(texts, DisclosurePolicy()))
        shuffle_bytes.append(get_total_shuffle_bytes() - bytes_before)
    assert shuffle_bytes[1] < 2.5 * shuffle_bytes[0]


def test_default_policy_finds_injected_term_and_excludes_duplicates_from_support(spark):
    mentions = [f"The Zorblat{' and' * n} of ann@example.com is in." for n in range(2)]
    duplicates = ["The quux of bob@example.com is in."] * 30
    texts = [*mentions, *duplicates, *(generate_text(seed, 60) for seed in range(64))]
    assert dict(find_revealing_terms(table(spark, texts)).collect()) == {"zorblat": 1.0}


def test_duplicate_texts_without_entity_count_once_in_term_document_frequency(spark):
    mentions = [f"The Zorblat of ann@example.com is{' in' * n}." for n in range(60)]
    texts = [
        *mentions,
        *["The Zorblat is in."] * 30,
        *(f"The {n} of it is in." for n in range(910)),
    ]
    actual = dict(find_revealing_terms(table(spark, texts)).collect())
    assert actual == pytest.approx(
        {"zorblat": 1 - math.log(60 / 61) / math.log(60 / 1_000)}
    )


@given(st.text("abcdefg", min_size=8, max_size=60))
def test_sliding_window_entropies_match_brute_force(text):
    window_counts = (Counter(text[i : i + 8]).values() for i in range(len(text) - 7))
    expected = [
        -sum(n / 8 * math.log2(n / 8) for n in counts) for counts in window_counts
    ]
    assert list(sliding_window_entropies(text, 8)) == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_keys_of_unknown_format_and_skips_allow_listed_strings(spark):
    key = "q8Zr2LmX0vTb7KcW4yNp9HsD1fGj"
    digest = "9c8b45435718dcc700c184a7e303cdc6"
    cases = {
        f"é {key}.": [("entropy_base64", 2, 30)],
        "a" * 300 + key: [("hex", 0, 300), ("entropy_base64", 0, 328)],
        digest.upper(): [("entropy_hex", 0, 32)],
        f"Token = '{digest}'": [
            ("assign", 0, 41),
            ("hex", 9, 41),
            ("entropy_hex", 9, 41),
        ],
        "AKIA" + "Q7" * 4 + "XEXAMPLE": [("access", 0, 20)],
        f"sha384-{key} 3f2b8c1e-9a47-4d05-b6e3-71c0d8f5a92e": [],
        "Donaudampfschifffahrtsgesellschaft getElementsByTagNameOrDefault 1234509876123450987612": [],
        generate_text(1, 300): [],
    }
    rows = collect_sorted_by_id(find_secrets(table(spark, [*cases, None, ""])))
    assert [[tuple(span) for span in row.spans] for row in rows] == [
        *cases.values(),
        [],
        [],
    ]
    assert [row.redacted for row in (rows[0], rows[3], rows[-2])] == [
        "é [SECRET].",
        "[SECRET]'",
        "",
    ]
    custom_allow_list = [*credentials.ALLOW_LIST, f"^{key}$"]
    assert (
        find_secrets(table(spark, [key]), allow_list=custom_allow_list).first().spans
        == []
    )


ALPHABETS = [
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_uppercase + "234567",
    string.ascii_letters + string.digits,
    string.digits + "ABCDEF",
]


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_entropy_detects_short_keys_and_keys_from_small_alphabets(spark, alphabet):
    # The keys are synthetic, generated from a fixed seed.
    rng = random.Random(1)
    lengths = (16, 20, 23, 24, 32)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for _ in range(400)
    ]
    rows = find_secrets(table(spark, [f"use {key} here" for key in keys])).collect()
    detected_by_length = Counter(
        len(keys[row.doc_id]) for row in rows if row.redacted == "use [SECRET] here"
    )
    assert (
        all(detected_by_length[length] >= 360 for length in lengths)
        and detected_by_length[32] >= 392
    ), detected_by_length


def test_reports_each_key_once_and_ignores_words_and_allow_listed_substrings(spark):
    # Both keys are synthetic.
    higher_entropy_key = "q8zr2lmx0vtb7kcw4ynp9hsd"
    lower_entropy_key = "k3j9x2k7m3q9w5x8j2m6z4k1"
    non_secrets = f"sha256-{lower_entropy_key} example_{lower_entropy_key} donaudampfschifffahrt2024 UNCOPYRIGHTABLEWORDS internationalization"
    rows = collect_sorted_by_id(
        find_secrets(table(spark, [higher_entropy_key, lower_entropy_key, non_secrets]))
    )
    assert [[tuple(span) for span in row.spans] for row in rows] == [
        [("entropy_base64", 0, 24)],
        [("entropy_lower", 0, 24)],
        [],
    ]


def test_allow_listed_word_exempts_only_its_own_segment(spark):
    key = "q8Zr2LmX0vTb7KcW4yNp9HsD1fGj5AeUo3RiYt6B"
    texts = [
        f"{prefix}{key}"
        for prefix in ("EXAMPLE_AUTH=", "/examples/", "example_", f"sha384-{key}/")
    ]
    rows = collect_sorted_by_id(
        find_secrets(table(spark, [*texts, f"{key}/placeholder"]))
    )
    assert [row.redacted for row in rows] == [
        "EXAMPLE_AUTH=[SECRET]",
        "/examples/[SECRET]",
        *texts[2:],
        "[SECRET]placeholder",
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(ALPHABETS), max_size=6), st.integers())
def test_high_entropy_spans_match_brute_force(alphabets, seed):
    def shannon_entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(seed)
    text = "".join(
        "".join(rng.choices(alphabet, k=rng.randint(5, 40))) + rng.choice(["", " "])
        for alphabet in alphabets
    )
    expected, covered_offsets = [], set()
    for char_class in credentials.CLASSES:
        for match in re.finditer(f"[{char_class.characters}]{{16,}}", text):
            candidate, window_size = match[0], min(24, len(match[0]))
            max_entropy = max(
                shannon_entropy(candidate[i : i + window_size])
                for i in range(len(candidate) - window_size + 1)
            )
            is_random = (
                re.search(char_class.mixed, candidate)
                and max_entropy
                >= char_class.min_bits * math.log(window_size, 24) - 1e-9
            )
            if is_random and not covered_offsets.issuperset(range(*match.span())):
                expected.append((char_class.kind, *match.span()))
                covered_offsets.update(range(*match.span()))
    assert (
        list(credentials.find_high_entropy_spans(text, credentials.CLASSES, []))
        == expected
    )
