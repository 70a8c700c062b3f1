"""Tests for benchmark decontamination against a brute-force item/document comparison."""

import random
import re

import pytest

from orderloom.llm import decontamination
from orderloom.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from orderloom.operators.combine import create_literal_df
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text


def make_benchmark_df(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def shingle_set(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize(
    ("least", "broadcast_up_to"), [(0.8, "10m"), (0.5, "-1"), (1.0, "10m")]
)
def test_finds_edited_items_of_varying_length(spark, configure, least, broadcast_up_to):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    rng = random.Random(0)
    items = [
        make_random_text(size, size) for size in (5, 6, 9, 14, 19, 36, 70, 150, 600)
    ]
    texts = []
    for i in range(270):
        words = items[i % len(items)].split()
        for _ in range(rng.randint(0, 1 + len(words) // 15)):
            words[rng.randrange(len(words))] = "edit"
        quoted = rng.choice([" ", ",\n"]).join(words).upper()
        texts.append(
            f"{make_random_text(1000 + i, rng.choice([0, 30, 3000]))} “{quoted}”."
        )
    benchmark_shingles = list(map(shingle_set, items))
    expected = [
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in enumerate(map(shingle_set, texts))
        for item_id, item_shingles in enumerate(benchmark_shingles)
        if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= least
    ]
    assert 50 < len(expected) < len(texts)
    corpus = documents(spark, enumerate(texts))
    assert_rows_equal(
        find_leaks(corpus, make_benchmark_df(spark, enumerate(items)), 5, least),
        expected,
    )


def test_phrase_shared_by_all_items_causes_no_false_candidates_or_missed_leaks(
    spark, monkeypatch
):
    def capture_step(df, original=decontamination.settled):
        steps[tuple(df.columns)] = original(df)
        return steps[tuple(df.columns)]

    steps, phrase = {}, make_random_text(0, 100)
    items = [f"{phrase} {make_random_text(i + 1, 60 if i else 20)}" for i in range(40)]
    texts = [
        items[7],
        *(f"{make_random_text(seed, 30)} {phrase}" for seed in range(100, 150)),
    ]
    monkeypatch.setattr(decontamination, "settled", capture_step)
    leaks = find_leaks(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    expected = [(0, 7), *((doc_id, 0) for doc_id in range(len(texts)))]
    assert_rows_equal(leaks.drop("containment"), expected)
    assert_rows_equal(steps["doc_id", "item_id"], expected)


def test_containment_threshold_is_inclusive(spark):
    words = make_random_text(1, 19).split()
    corpus = documents(spark, [(size, " ".join(words[:size])) for size in (15, 16)])
    assert_rows_equal(
        find_leaks(corpus, make_benchmark_df(spark, [(1, make_random_text(1, 19))])),
        [(16, 1, 0.8)],
    )


def test_finds_item_split_across_rows_with_same_doc_id(spark):
    words = make_random_text(1, 40).split()
    corpus = documents(
        spark, [(7, " ".join(words[start : start + 8])) for start in range(0, 36, 4)]
    )
    assert_rows_equal(
        find_leaks(corpus, make_benchmark_df(spark, [(1, make_random_text(1, 40))])),
        [(7, 1, 1.0)],
    )


def test_edge_case_rows_in_corpus_and_benchmark(spark):
    suffix = make_random_text(9004, 60_000)[-80:].partition(" ")[2]
    items = [
        (1, None),
        (2, "?"),
        (3, "Yes, no"),
        (4, suffix),
        (4, suffix),
        (None, make_random_text(9008, 9)),
    ]
    corpus = documents(
        spark, [(1, "yes no"), (2, "yes no maybe"), *make_edge_case_rows()]
    )
    leaks = find_leaks(corpus, make_benchmark_df(spark, items))
    assert_rows_equal(leaks, [(1, 3, 1.0), (9004, 4, 1.0), (None, None, 1.0)])

    clean_ids = list(zip([2, 9001, 9002, 9003, 9005, 9005, 9006, 9006]))
    report = build_contamination_report(corpus, leaks)
    clean_df = drop_contaminated(corpus, leaks)
    assert_rows_equal(report.where("NOT contaminated").select("doc_id"), clean_ids)
    assert_rows_equal(clean_df.select("doc_id"), clean_ids)
    assert clean_df.columns == corpus.columns
    assert_rows_equal(find_leaks(corpus, make_benchmark_df(spark, [])), [])
    assert_rows_equal(
        find_leaks(documents(spark, []), make_benchmark_df(spark, items)), []
    )


def test_plans_avoid_python_udfs_rdd_scans_and_cross_joins(spark, monkeypatch):
    def capture_plan(df, original=decontamination.settled):
        plans.append(get_physical_plan(df))
        return original(df)

    plans, rows = [], [(1, make_random_text(1, 20))]
    monkeypatch.setattr(decontamination, "settled", capture_plan)
    capture_plan(find_leaks(documents(spark, rows), make_benchmark_df(spark, rows)))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
