"""Tests for token encoding, decoding and counting against the tokenizers library on full texts."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm.bpe import chunk_by_content, decode_documents, encode_documents
from orderloom.llm.token_counts import count_merges, count_tokens
from orderloom.llm.tokenizer import (
    WordEncoder,
    WordTable,
    broadcast_tokenizer,
    tokenize,
)
from orderloom.operators.combine import create_literal_df
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    make_edge_case_text,
    documents,
    make_edge_case_rows,
    make_random_text,
)


def get_reference_token_ids(path, rows):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [
        (doc_id, tuple(encoding.ids))
        for (doc_id, _), encoding in zip(rows, encodings, strict=True)
    ]


def make_overlapping_rows():
    """Build rows that share edge-case passages, plus rows with no word boundaries."""
    rng = random.Random(0)
    passages = [make_edge_case_text(seed, 120) for seed in range(40)]
    texts = [
        "".join(rng.choices(passages, k=4))[rng.randrange(50) :] for _ in range(150)
    ]
    unspaced_text = make_random_text(0, 3000).replace(" ", "")
    texts += [
        unspaced_text,
        f"x{unspaced_text}",
        "a" * 5000,
        " " * 5000,
        "ab " * 3000,
        "😀" * 2000,
    ] * 2
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("name", ["byte_bpe", "word_bpe"])
def test_per_word_encoding_matches_reference(request, name):
    path = request.getfixturevalue(name)
    texts = [make_edge_case_text(seed, seed % 40) for seed in range(5000)]
    texts += [
        f"a{chr(code)} \n b{chr(code)}\n c{chr(code)}.#" for code in range(0x3100)
    ]
    latin_chars = [chr(code) for code in range(256) if chr(code).isalpha()] + [
        " ",
        "\n",
    ] * 12
    texts += [
        "".join(random.Random(seed).choices(latin_chars, k=60)) for seed in range(2000)
    ]
    result = (
        WordEncoder(Path(path).read_text("utf-8"))
        .encode_all(pa.array(texts))
        .to_pylist()
    )
    assert list(enumerate(map(tuple, result))) == get_reference_token_ids(
        path, list(enumerate(texts))
    )


def test_bounded_word_cache_computes_frequent_word_once(monkeypatch):
    def spy_length(word):
        computed_words.append(word)
        return len(word)

    monkeypatch.setattr("orderloom.llm.tokenizer._KNOWN_WORD_BYTES", 500)
    computed_words = []
    texts = [
        f"so common {make_random_text(seed, seed % 9)}" * (seed % 5)
        for seed in range(200)
    ]
    result = WordTable(spy_length, pa.int32()).apply(pa.array([text]) for text in texts)
    assert [sum(lengths.to_pylist()) for lengths, _ in result] == list(map(len, texts))
    assert computed_words.count(b" common") == 1


def test_tokenize_appends_end_id_to_every_row(spark, word_bpe):
    expected = [
        (doc_id, (*ids, 2))
        for doc_id, ids in get_reference_token_ids(word_bpe, make_edge_case_rows())
    ]
    assert_rows_equal(
        tokenize(documents(spark, make_edge_case_rows()), word_bpe, end_id=2), expected
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "broadcast_up_to"), [(12, "10m"), (64, "-1"), (512, "1m")]
)
def test_encoding_with_chunk_reuse_matches_reference(
    spark, configure, byte_bpe, chunk_bytes, broadcast_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    rows = make_overlapping_rows()
    tokens = encode_documents(
        documents(spark, rows), byte_bpe, chunk_bytes, decode=True
    )
    expected = zip(get_reference_token_ids(byte_bpe, rows), rows, strict=True)
    assert_rows_equal(
        tokens.drop("reused_bytes"),
        [(*encoded, text or "") for encoded, (_, text) in expected],
    )


def test_reuses_only_chunks_shared_between_documents(spark, byte_bpe):
    shared_text = make_random_text(0, 3000)
    rows = enumerate(
        [
            f"{make_random_text(1, 7)} {shared_text}",
            f"{shared_text} {make_random_text(2, 9)}",
            make_random_text(3, 3000),
        ]
    )
    reused_bytes = dict(
        to_sorted_rows(encode_documents(documents(spark, rows), byte_bpe).drop("ids"))
    )
    assert (
        reused_bytes[0] == reused_bytes[1] > 0.8 * len(shared_text)
        and reused_bytes[2] == 0
    )


def test_chunking_is_lossless_and_respects_utf8_boundaries():
    text = make_edge_case_text(1, 5000)
    assert (
        "".join(chunk.decode() for _, chunk in chunk_by_content(text.encode(), 16))
        == text
    )


def test_decoding_arbitrary_ids_matches_reference(spark, byte_bpe):
    rng = random.Random(0)
    decode = Tokenizer.from_file(byte_bpe).decode
    sequences = [rng.choices(range(300), k=20) for _ in range(200)] + [
        list(range(50_300)),
        [],
    ]
    input_df = create_literal_df(
        spark, zip([*sequences, None, [None, -1, 64]]), "ids array<int>"
    )
    expected = [decode(ids, skip_special_tokens=False) for ids in sequences]
    assert_rows_equal(
        decode_documents(input_df, byte_bpe).select("text"),
        list(zip([*expected, "", "a"])),
    )


def test_merges_leftmost_lowest_rank_pair_first():
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    assert count_merges("", {}) == 0


def test_token_counts_match_reference(spark, byte_bpe):
    rows = [*make_overlapping_rows(), (500, " a" * 1024), (501, " a" * 1025)]
    expected = [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 1024)
        for (doc_id, ids), (_, text) in zip(
            get_reference_token_ids(byte_bpe, rows), rows, strict=True
        )
    ]
    assert_rows_equal(count_tokens(documents(spark, rows), byte_bpe), expected)


@pytest.mark.parametrize("operator", [encode_documents, count_tokens, tokenize])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, byte_bpe, operator, rows):
    assert len(operator(documents(spark, rows), byte_bpe).collect()) == len(rows)


def test_rejects_unsupported_tokenizers(spark, tmp_path, byte_bpe, word_bpe):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(spark, word_bpe, lossless=True)
    for override in ({"use_regex": False}, {"add_prefix_space": True}):
        config = json.loads(Path(byte_bpe).read_bytes())
        config["pre_tokenizer"] |= override
        (tmp_path / "other.json").write_text(json.dumps(config))
        with pytest.raises(ValueError, match="each word on its own"):
            broadcast_tokenizer(spark, str(tmp_path / "other.json"))
