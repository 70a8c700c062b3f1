"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import repeats
from orderloom.llm.suffixes import longest_previous_factors, build_suffix_array
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_edge_case_text,
    documents,
    load_sample_texts,
    make_edge_case_rows,
    make_random_text,
)


def compute_expected_rows(rows, width, keep_first):
    distinct_rows = sorted(set(rows), key=lambda row: -1 if row[0] is None else row[0])
    texts = {row: (row[1] or "").encode() for row in distinct_rows}

    def get_windows(text):
        return [text[start : start + width] for start in range(len(text) - width + 1)]

    counts = Counter(window for text in texts.values() for window in get_windows(text))
    seen, results = set(), {}
    for row, text in texts.items():
        duplicate_mask = np.zeros(len(text), bool)
        for start, window in enumerate(get_windows(text)):
            if window in seen if keep_first else counts[window] > 1:
                duplicate_mask[start : start + width] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results[row] = (
            row[0],
            len(text),
            tuple(boundaries[::2]),
            tuple(boundaries[1::2]),
            retained_bytes,
        )
    return [results[row] for row in rows]


def assert_matches_reference(spark, rows, width, keep_first, **options):
    result = repeats.remove_duplicate_substrings(
        documents(spark, rows), width, keep_first, **options
    )
    actual = result.select("doc_id", "n_bytes", "spans.start", "spans.stop", "kept")
    assert_rows_equal(actual, compute_expected_rows(rows, width, keep_first))


@given(st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=60).map(bytes))
def test_longest_previous_factors(text):
    starts = np.arange(len(text) - 5)
    suffix_array, lcp = build_suffix_array(np.frombuffer(text, np.uint8), starts, 6)
    matches = (
        [commonprefix([text[i:][:6], text[j:]]) for j in range(i)] for i in suffix_array
    )
    expected = [max(map(len, prefixes), default=0) for prefixes in matches]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_matches_reference_on_corpus_with_edge_cases(spark, tiny_exports, keep_first):
    passage = make_random_text(1, 100)
    long_text = make_random_text(9004, 60_000)
    injected_texts = [
        *(
            f"{delimiter}{make_random_text(size, 60)[:size]}{delimiter}"
            for size in (199, 200, 201)
            for delimiter in "<>"
        ),
        *("a" * 200, "b" * 201, "cd" * 101, "ef " * 900, f"{passage}|{passage}"),
        *(
            long_text[32_700:32_950],
            make_random_text(2, 60)[:150],
            make_random_text(2, 60)[150:300],
            make_random_text(2, 60),
        ),
        *(f"{letter}{make_edge_case_text(3, 200)}" for letter in "éĩ"),
    ]
    rows = [
        *load_sample_texts(tiny_exports),
        *enumerate(injected_texts, 1000),
        *make_edge_case_rows(),
    ]
    assert_matches_reference(spark, rows, 200, keep_first)


@pytest.mark.parametrize(("width", "keep_first"), [(1, True), (12, False), (16, True)])
def test_matches_reference_on_binary_alphabet_with_oversized_buckets(
    spark, width, keep_first
):
    rng = random.Random(width)
    rows = list(
        enumerate("".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(150))
    )
    assert_matches_reference(spark, rows + rows[:20], width, keep_first, bucket_rows=4)


@pytest.mark.parametrize("keep_first", [True, False])
def test_frequent_passages_do_not_skew_buckets(spark, monkeypatch, keep_first):
    def check_bucket_sizes(*args, original=repeats._in_small_buckets):
        segments = original(*args)
        assert segments.groupBy("anchor").count().filter("count > 10").isEmpty()
        return segments

    monkeypatch.setattr(repeats, "_in_small_buckets", check_bucket_sizes)
    shared_passages = [
        make_random_text(1, 70),
        make_random_text(2, 70)[:180],
        "ha " * 150,
    ]
    texts = (
        f"{make_random_text(10 + n, 40)}{shared_passages[n % 3]}{make_random_text(1000 + n, 40)}"
        for n in range(300)
    )
    assert_matches_reference(
        spark, list(enumerate(texts)), 200, keep_first, bucket_rows=10
    )


def test_handles_split_multibyte_character_and_empty_input(spark):
    result = repeats.remove_duplicate_substrings(
        documents(spark, [(1, "éwxyz"), (2, "ĩwxyz")]), 5
    )
    assert_rows_equal(result.select("doc_id", "text"), [(1, "éwxyz"), (2, "\ufffd")])
    assert_rows_equal(repeats.remove_duplicate_substrings(documents(spark, [])), [])
