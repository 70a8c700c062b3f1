"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.operators.combine import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor block cell chunks component_id copies count cut data digest edges fingerprint follows
    guess hash host ids item_id kept links lot n new node packed partition path rank recurs rule
    score shingle size spans start text_key variant verdict words _bits _word _lookup_doc_id
""".split()

_EDGE_CASE_FRAGMENTS = [
    *"the of and international tokenization it's we'll I'VE 2023 3.14 x_y".split(),
    *"é e\u0301 à ß İ ΟΔΟΣ привет 漢字かな 😀 👩\u200d👧".split(),
    *"\ufffd \0 ' 's ... , . ! ? # $ × ÷ <| |>".split(),
    *[" "] * 12,
    *[
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ],
    "<|endoftext|>",
    "<|startoftext|>",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit(None).cast("string")))


def load_sample_texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values(), strict=True))


def make_random_text(seed: int, num_words: int) -> str:
    """Generate words of random letters, so that different seeds produce unrelated texts."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 9) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=length)) for length in lengths
    )


def make_edge_case_text(seed: int, num_fragments: int) -> str:
    """Generate text from a random mix of tokenizer edge cases."""
    return "".join(random.Random(seed).choices(_EDGE_CASE_FRAGMENTS, k=num_fragments))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, plus duplicate rows and IDs and a null ID."""
    duplicate_row = (9005, make_random_text(9005, 60))
    rows = [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (9004, make_random_text(9004, 60_000)),
        duplicate_row,
        duplicate_row,
    ]
    return [
        *rows,
        (9006, make_random_text(9006, 50)),
        (9006, make_random_text(9007, 50)),
        (None, make_random_text(9008, 50)),
    ]
