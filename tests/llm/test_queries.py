"""End-to-end tests for the corpus queries and pipeline on full tables."""

import zlib
from hashlib import sha256
from itertools import accumulate

import pytest
from pyspark.sql.functions import when
from tokenizers import Tokenizer

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.steps import read_table, settled
from orderloom.operators.combine import create_literal_df
from orderloom.statements import load_statement
from tests.compare import (
    assert_rows_equal,
    assert_frames_equal,
    to_sorted_rows,
    run_sql,
)
from tests.llm.corpus import load_sample_texts, with_conflicting_columns
from tests.llm.test_repeats import compute_expected_rows
from tests.llm.test_tokens import get_reference_token_ids


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_url_verdicts(spark, small_exports):
    expected = run_sql(small_exports, load_statement("url_verdicts"))
    assert_frames_equal(queries.url_verdicts(spark, small_exports), expected)


def test_benchmark_leaks(spark, small_exports):
    expected = run_sql(small_exports, load_statement("benchmark_leaks"))
    assert any(expected["contaminated"].to_pylist())
    assert to_sorted_rows(
        queries.benchmark_leaks(spark, small_exports)
    ) == to_sorted_rows(expected)


def test_bpe_round_trip_and_token_counts(spark, small_exports, byte_bpe):
    texts = dict(load_sample_texts(small_exports))
    encoded = get_reference_token_ids(byte_bpe, texts.items())
    assert_rows_equal(
        queries.bpe_round_trip(spark, small_exports).drop("reused_bytes"),
        [
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
            for doc_id, ids in encoded
        ],
    )
    assert_rows_equal(
        queries.token_counts(spark, small_exports),
        [
            (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
            for doc_id, ids in encoded
        ],
    )


def test_token_store_round_trip(spark, small_exports, word_bpe):
    encoded = sorted(
        get_reference_token_ids(word_bpe, load_sample_texts(small_exports))
    )
    packed = {
        doc_id: b"".join(token_id.to_bytes(4, "little") for token_id in (*ids, 2))
        for doc_id, ids in encoded
    }
    offsets = accumulate((len(data) // 4 for data in packed.values()), initial=0)
    assert_rows_equal(
        queries.token_store_round_trip(spark, small_exports),
        [
            (doc_id, next(offsets), len(data) // 4, zlib.crc32(data))
            for doc_id, data in packed.items()
        ],
    )


def test_repeated_passages(spark, tiny_exports):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(starts),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, retained_bytes in compute_expected_rows(
            load_sample_texts(tiny_exports), 200, False
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, tiny_exports), expected)


def test_predicts_held_out_languages_without_label_leakage(
    spark, small_exports, tmp_path
):
    input_df = read_table(spark, small_exports, "documents")
    true_labels = dict(to_sorted_rows(input_df.select("doc_id", "lang")))
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_lang = when(input_df.doc_id.isin(held_out), "xx").otherwise(input_df.lang)
    input_df.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result = queries.language_predictions(spark, small_exports)
    assert_frames_equal(queries.language_predictions(spark, str(tmp_path)), result)
    predictions = dict(
        to_sorted_rows(result.filter("held_out").select("doc_id", "lang_pred"))
    )
    assert predictions.keys() == held_out
    assert sum(
        predictions[doc_id] == true_labels[doc_id] for doc_id in held_out
    ) >= 0.97 * len(held_out)
    assert result.filter("rejected").count() <= 0.02 * len(true_labels)


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        (
            queries.embedding_duplicates,
            "embeddings",
            "vec_id n_links component_id kept",
        ),
        (queries.simhash_duplicates, "documents", "doc_id fingerprint component_id"),
        (queries.pseudonymized_texts, "documents", "doc_id text n_replaced spans"),
    ],
)
def test_query_returns_one_row_per_input_row(
    spark, tiny_exports, query, table, columns
):
    result = query(spark, tiny_exports)
    key = columns.split()[0]
    assert result.columns == columns.split()
    assert_frames_equal(
        result.select(key), read_table(spark, tiny_exports, table).select(key)
    )


def test_each_pipeline_stage_produces_expected_output(spark, tiny_exports, byte_bpe):
    input_df = read_table(spark, tiny_exports, "documents")
    english_texts = [
        row.text for row in input_df.filter("lang = 'en' AND n_chars > 1500").take(4)
    ]
    reversed_texts = [" ".join(text.split()[::-1]) for text in english_texts]
    benchmark_text = read_table(spark, tiny_exports, "benchmark").first().text
    # The card number is synthetic test data.
    texts = [
        None,
        "",
        "123",
        reversed_texts[0],
        reversed_texts[0].upper(),
        f"{reversed_texts[1]} {benchmark_text}",
    ]
    texts += [
        f"{reversed_texts[2]} 4111111111111111 on 1 May 2020",
        " ".join([reversed_texts[3]] * 200),
    ]
    injected_df = create_literal_df(
        spark, [*enumerate(texts, 1000)] * 2, "doc_id long, text string"
    )
    docs = with_conflicting_columns(
        input_df.unionByName(injected_df, allowMissingColumns=True)
    )

    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        previous_docs, docs = docs, settled(stage(spark, docs, tiny_exports))
        ids_by_stage.append(
            sorted(row.doc_id - 1000 for row in docs.filter("doc_id >= 1000").collect())
        )
    assert ids_by_stage == [sorted([3, 4, 5, 6, 7] * 2), [3, 5, 6, 7], *[[3, 6, 7]] * 3]
    assert previous_docs.filter(
        "contains(text, '4111111111111111') OR n_chars != length(text)"
    ).isEmpty()
    assert_frames_equal(
        docs.select("doc_id", "text"), previous_docs.select("doc_id", "text")
    )
    encode = Tokenizer.from_file(byte_bpe).encode
    assert all(row.ids == encode(row.text).ids for row in docs.collect())


def test_pipeline_runs_on_populated_and_empty_tables(spark, tiny_exports, tmp_path):
    assert 150 < corpus_pipeline.run(spark, tiny_exports).count() < 200
    for name in ("documents", "benchmark"):
        read_table(spark, tiny_exports, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
