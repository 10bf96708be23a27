"""Tests for the similarity joins, checked against a brute-force all-pairs comparison. All strings are synthetic."""

import random
from itertools import combinations, product

import pytest

from tests.store_model import edit_distance
from tests.support import assert_rows_equal
from watchmill.operators.similarity import edit_distance_join, trigram_self_join


def generate_misspellings(seed: int, count: int) -> list[str]:
    """Return distinct strings of varying length, each within a few edits of one of several base strings."""
    rng, texts = random.Random(seed), set()
    while len(texts) < count:
        text = rng.choice(
            [
                "a",
                "ab𠀋",
                "abcabc",
                "mara dorsen",
                "north star trading company",
                "the quick brown fox " * 3,
            ]
        )
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *"abé𠀋 %"])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text or "b")
    return sorted(texts)


@pytest.mark.parametrize("crowd", [1, 1000])
def test_edit_distance_join_matches_brute_force(spark, crowd):
    probes = generate_misspellings(2, 120)
    entries = generate_misspellings(3, 120)
    result_df = edit_distance_join(
        spark.createDataFrame(product("k", probes), "kind string, probe string"),
        spark.createDataFrame(product("kx", entries), "kind string, entry string"),
        ["kind"],
        crowd,
    )
    distances = [
        ("k", *pair, edit_distance(*pair)) for pair in product(probes, entries)
    ]
    assert_rows_equal(result_df, [row for row in distances if row[-1] <= 2])


@pytest.mark.parametrize(
    ("threshold", "crowd"), [(0.8, 1000), (0.8, 2), (0.5, 20), (1.0, 1000)]
)
def test_trigram_self_join_matches_brute_force_jaccard(spark, threshold, crowd):
    trigrams = {
        text: {text[pos : pos + 3] for pos in range(len(text) - 2)}
        for text in generate_misspellings(4, 250)
    }
    pairs = combinations([text for text in trigrams if trigrams[text]], 2)
    similarities = [
        (
            left,
            right,
            len(trigrams[left] & trigrams[right])
            / len(trigrams[left] | trigrams[right]),
        )
        for left, right in pairs
    ]
    result_df = trigram_self_join(
        spark.createDataFrame(product([None, *trigrams]), "text string"),
        threshold,
        crowd,
    )
    assert_rows_equal(result_df, [row for row in similarities if row[-1] >= threshold])
