"""Tests for language identification using synthetic languages."""

import random

import pytest

from orderloom.llm.languages import (
    drop_unidentified,
    identify_languages,
    train_language_dictionaries,
)
from orderloom.operators.combine import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, with_conflicting_columns

SYLLABLES = {
    "ka": "ka ki ku ta ti mo no ra se yu",
    "zor": "zor brz grü wch ost ßen dre lich um",
}


def make_language_text(language, seed, num_words):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def examples():
    sizes = {"zor": 600, "ka": 200}
    rows = [
        (make_language_text(lang, seed, 50), lang)
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    return [*rows, *[rows[-1]] * 900, (None, "xx"), ("12 !", "yy"), ("words", None)]


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(
    spark, examples
):
    model = train_language_dictionaries(
        make_labelled_df(spark, examples), sample_rows=50, excerpt_chars=40
    )
    assert list(model) == ["zor", "ka"]
    assert [len(dictionary.decode()) for dictionary in model.values()] == [50 * 40] * 2
    assert (
        train_language_dictionaries(
            make_labelled_df(spark, examples[799::-1]).repartition(3), 50, 40
        )
        == model
    )


def test_identifies_known_languages_and_rejects_unidentifiable_text(spark, examples):
    model = train_language_dictionaries(make_labelled_df(spark, examples))
    identifiable = [
        (1, make_language_text("ka", -1, 6)),
        (1, make_language_text("ka", -1, 6)),
        (None, make_language_text("ka", -2, 30).upper().replace(" ", "!!\n")),
        (
            3,
            f"{make_language_text('ka', -3, 500)} {make_language_text('zor', -3, 100_000)}",
        ),
    ]
    unidentifiable = [
        (4, None),
        (5, ""),
        (6, "12 \u0301 😀"),
        (7, "совсем другой язык"),
    ]
    corpus = documents(spark, identifiable + unidentifiable)
    predictions = identify_languages(corpus, model)
    assert predictions.filter("NOT score BETWEEN 0 AND 1").isEmpty()
    assert_rows_equal(
        predictions.drop("score"),
        [(1, "ka", False), (1, "ka", False), (None, "ka", False), (3, "zor", False)]
        + [(4, "und", True), (5, "und", True), (6, "und", True), (7, "zor", True)],
    )
    identified_df = drop_unidentified(corpus, model)
    assert identified_df.columns == corpus.columns
    assert_rows_equal(identified_df.select("doc_id", "text"), identifiable)


def test_training_with_one_zero_or_too_many_languages(spark, examples):
    corpus = documents(spark, [(1, make_language_text("zor", -1, 40))])
    for rows, expected in ((examples[:300], ("zor", False)), ([], ("und", True))):
        model = train_language_dictionaries(make_labelled_df(spark, rows))
        assert_rows_equal(
            identify_languages(corpus, model).select("lang_pred", "rejected"),
            [expected],
        )
        assert_rows_equal(identify_languages(documents(spark, []), model), [])
    with pytest.raises(ValueError, match="languages"):
        train_language_dictionaries(
            make_labelled_df(spark, [("a", str(i)) for i in range(300)])
        )
