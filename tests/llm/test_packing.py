"""Test token pieces against full-text tokenization, and bin counts against their bounds."""

import math
import random
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, numbered, generate_text
from tests.support import assert_rows_equal, collect_rows
from watchmill.llm import queries
from watchmill.llm.configurations import (
    solve_bounded_knapsack,
    plan_bins,
    solve_configurations,
)
from watchmill.llm.packing import assemble_sequences, pack_pieces
from watchmill.llm.tokens import tokenize_to_ids, tokenize_to_pieces


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def check_and_count_bins(histogram: dict[int, int], capacity: int) -> int:
    """Assert that the planned bins hold exactly the given items within capacity, and return the bin count."""
    patterns = plan_bins(histogram, capacity)
    packed_counts = Counter()
    for contents, copies in patterns:
        assert (
            copies > 0
            and sum(length * count for length, count in contents.items()) <= capacity
        )
        packed_counts.update(
            {length: count * copies for length, count in contents.items()}
        )
    assert packed_counts == histogram
    return sum(pattern.copies for pattern in patterns)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_no_gaps(pieces: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packed_pieces_match_reference_and_use_fewest_sequences(
    spark, corpus_dir, corpus, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_NAME}")
    expected = []
    for doc in corpus:
        ids = array("I", [*reference_token_ids(tokenizer, doc.text), 1])
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            expected.append(
                (doc.doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids))
            )
    packed_df = queries.packed_pieces(spark, corpus_dir)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert assert_no_gaps(collect_rows(packed_df), 4096) == math.ceil(
        sum(row[3] for row in expected) / 4096
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(spark, tokenizer_dir, name):
    rng = random.Random(1)
    fragments = [
        *"aZÉ'.,!*1 \n\t\x0b\x1f\xa0́ΣİßÞ×²",
        "'s",
        "it",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=30)) for _ in range(500)],
    ]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    ids_col = tokenize_to_ids(spark, "text", f"{tokenizer_dir}/{name}")
    actual_df = create_docs_df(spark, numbered(texts)).select(
        "doc_id", ids_col.alias("ids")
    )
    assert_rows_equal(
        actual_df,
        [
            (n, array("I", reference_token_ids(tokenizer, text)).tobytes())
            for n, text in enumerate(texts)
        ],
    )


def test_sequences_contain_their_pieces_and_packing_is_deterministic(
    spark, tokenizer_dir
):
    docs_df = create_docs_df(
        spark,
        numbered(
            [None, "a " * 31, "a " * 32, *[generate_text(n, n) for n in range(40)]]
        )
        * 2,
    )
    pieces_df = tokenize_to_pieces(
        docs_df, f"{tokenizer_dir}/{queries.TOKENIZER_NAME}", 32, end_id=1
    )
    boundary_df = pieces_df.filter("doc_id < 3").select("doc_id", "start", "length")
    assert_rows_equal(boundary_df, [(0, 0, 1), (1, 0, 32), (2, 0, 32), (2, 32, 1)] * 2)
    packed_df = pack_pieces(pieces_df, 32)
    sequences = {
        row.sequence_id: row for row in collect_rows(assemble_sequences(packed_df))
    }
    for piece in collect_rows(packed_df):
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(3), 32), collect_rows(packed_df)
    )


def test_packing_handles_skewed_piece_lengths(spark):
    pieces_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 4, 3) AS length", "'stale' AS offset", "id % 2 AS rank"
    )
    assert assert_no_gaps(collect_rows(pack_pieces(pieces_df, 10)), 10) == 3000


@pytest.mark.parametrize("length", ["0", "11", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 10)


def test_bounded_knapsack_matches_brute_force():
    rng = random.Random(2)
    for _ in range(30):
        sizes, prices = rng.sample(range(3, 20), 4), [rng.random() for _ in range(4)]
        limits = [min(rng.randint(1, 5), 40 // size) for size in sizes]
        feasible = [
            counts
            for counts in product(*[range(limit + 1) for limit in limits])
            if np.dot(counts, sizes) <= 40
        ]
        actual = tuple(solve_bounded_knapsack(sizes, prices, limits, 40))
        assert actual == max(feasible, key=lambda counts: np.dot(counts, prices))


def test_configuration_lp_beats_best_fit_decreasing_worst_case():
    histogram = {23: 1200, 26: 600, 27: 600, 51: 600}
    sizes, demands = np.array(list(histogram.items())).T
    solution = solve_configurations(sizes, demands, 100)
    assert (
        sum(np.array(counts) * bins for counts, bins in solution.items())
        >= demands * 0.999
    ).all()
    assert sum(solution.values()) < 1.03 * 900
    assert check_and_count_bins(histogram, 100) <= 1.01 * 900
    assert best_fit_decreasing(list(Counter(histogram).elements()), 100) == 1100


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.lognormvariate(6, 1),
        lambda rng: rng.uniform(1, 4096),
        lambda rng: rng.uniform(800, 2100),
        lambda rng: rng.gauss(1370, 30),
    ],
    ids=["long-tailed", "uniform", "middling", "thirds"],
)
def test_uses_at_most_one_more_bin_than_best_fit_decreasing(draw):
    rng = random.Random(3)
    lengths = [min(int(draw(rng)) + 1, 4096) for _ in range(20_000)]
    assert (
        check_and_count_bins(Counter(lengths), 4096)
        <= best_fit_decreasing(lengths, 4096) + 1
    )


def test_configuration_lp_uses_fewer_bins_than_greedy_packing():
    rng = random.Random(3)
    lengths = [rng.randint(801, 2100) for _ in range(20_000)]
    assert (
        check_and_count_bins(Counter(lengths), 4096)
        < 1.02 * sum(lengths) / 4096
        < 0.97 * best_fit_decreasing(lengths, 4096)
    )


def test_small_inputs_are_within_one_bin_of_optimal():
    def optimal_bin_count(lengths: list[int], loads: tuple[int, ...] = ()) -> int:
        if not lengths:
            return len(loads)
        placements = [
            (*loads[:i], load + lengths[0], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            optimal_bin_count(lengths[1:], placement)
            for placement in placements
            if max(placement) <= 30
        )

    rng = random.Random(4)
    cases = [[rng.randint(5, 22) for _ in range(8)] for _ in range(40)]
    extra_bins = [
        check_and_count_bins(Counter(lengths), 30) - optimal_bin_count(lengths)
        for lengths in cases
    ]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 2


def test_plan_stays_small_for_billions_of_items():
    histogram = {length: 10**9 // length + length for length in range(1, 513)}
    assert len(plan_bins(histogram, 512)) < 3000
    assert (
        check_and_count_bins(histogram, 512)
        < 1.001 * sum(length * count for length, count in histogram.items()) / 512
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**6), max_size=8))
def test_any_histogram_is_packed_exactly(histogram):
    assert (
        check_and_count_bins(histogram, 60)
        >= sum(length * count for length, count in histogram.items()) / 60
    )
