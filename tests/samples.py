"""Small test datasets. All values, including the deliberately malformed ones, are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.combine import create_literal_df
from orderloom.operators.conform import get_conformed_rows
from orderloom.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TABLES,
    TRANSLATIONS,
    TableSpec,
)
from orderloom.sources.exports import SOURCE_FILES
from orderloom.storage.commits import CommittedFolder

Rows = Sequence[Sequence]

# Small enough to compute expected results by hand. Omitted trailing columns are null.
SAMPLE_TABLES: Mapping[TableSpec, Rows] = {
    ORDERS: [
        ("o1", "c1", "delivered", "2021-09-13 08:00:00"),
        ("o2", "c2", "canceled"),
        ("o3", "c9", "shipped"),
        (None, "c1", "created"),
        ("o5", None, "created"),
    ],
    ITEMS: [
        ("o1", "1", "p1", "s1", "2021-09-19 09:45:35", "58.5", "13.25"),
        ("o1", "2", "p1", "s2", "2021-09-20 09:45:35", "10.5", "1.25"),
        ("o3", "1", "p2", "s1", "2021-09-21", "5", "0.5"),
        ("o7", "1", "p1", "s1", "soon", "1", "0"),
        ("o1", "3", None, "s1", "2021-09-19", "9.75", "1"),
    ],
    PAYMENTS: [
        ("o1", "1", "voucher", "1", "50"),
        ("o1", "2", None, "x", "19"),
        ("o1", "3", "voucher", "2.9", "14.5"),
        ("o3", "1", "bank_slip", "1", "5.5"),
    ],
    REVIEWS: [
        ("r1", "o1", "4"),
        ("r2", "o1", "5"),
        ("r3", "o1"),
        (None, "o1", "1"),
        ("r4", None),
    ],
    PRODUCTS: [
        ("p1", "perfumaria", "40", "287", "1", "225", "16", "10", "14"),
        ("p2", None, None, None, None, None, "30", "18", "20"),
    ],
    CUSTOMERS: [("c1", "u1", "0100100"), ("c2", "u2"), ("c3", "u1", "100100")],
    GEOLOCATION: [
        ("0100100", "-23.5", "-46.5"),
        ("0100100", "-24", "-47"),
        (None, "-1", "-2"),
    ],
    SELLERS: [("s1", "0100100"), ("s2", "9999999")],
    TRANSLATIONS: [("perfumaria", "perfumery"), ("perfumaria", "scents")],
}

_ARRIVAL_TIME = datetime(2023, 1, 5, 23, 30, tzinfo=UTC)
_DIRTY_VALUES_BY_TYPE = {
    "string": ["", " ", "NULL", "Ünï 😀", 'a, "b"', "back\\slash\\", "two\nlines"],
    "int": ["2.7", "-2.7", " 3 ", "+4", "1e1", "1,5", "2147483648", "", "n/a"],
    "float": [
        "NaN",
        "Infinity",
        "-Infinity",
        "0",
        "-3.5",
        " 1e2 ",
        "12,90",
        "$12.90",
        "",
    ],
    "double": ["NaN", "Infinity", "90", "-90", "179.5", "200", "12,5", ""],
    "timestamp": [
        "2022-03-13 02:30:00",
        "2022-08-31T23:30:00-03:00",
        " 2021-12-31T23:59:59.250Z ",
        "2022-02-01",
        "1969-12-31 23:59:59.5",
        "2021-02-30 10:00:00",
        "31/12/2021 10:00",
        "0000-00-00 00:00:00",
    ],
}
_VALUES_BY_COLUMN_SUFFIX = {
    "city": ["são paulo", "SAO  PAULO ", "sa\u0303o paulo", "rio, sul", "Rio, Sul"],
    "state": ["SP", "sp", "RJ"],
    "status": ["delivered", "shipped", "approved", "canceled"],
    "type": ["voucher", "credit_card", "Voucher"],
    "name": ["casa", "esporte", "moda"],
    "english": ["home", "sport"],
    "title": ["bom", "RUIM"],
    "message": ["chegou bem rápido", "não chegou", "bom, muito bom"],
    "prefix": [f"{number:07d}" for number in range(12)] + ["11"],
}


def make_string_table(columns: Iterable[str], rows: Rows) -> pa.Table:
    """Build an Arrow table of string columns, padding short rows with nulls."""
    schema = pa.schema([(name, pa.string()) for name in columns])
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def landed(spark: SparkSession, spec: TableSpec, rows: Rows | None = None) -> DataFrame:
    """Build a raw DataFrame of string columns, defaulting to the rows in ``SAMPLE_TABLES``."""
    return spark.createDataFrame(
        make_string_table(spec.columns, SAMPLE_TABLES[spec] if rows is None else rows)
    )


def conformed(
    spark: SparkSession, spec: TableSpec, rows: Rows | None = None
) -> DataFrame:
    """Like ``landed``, but cast columns to their types and drop rows with a missing key."""
    return get_conformed_rows(landed(spark, spec, rows), spec)


def make_updates_table(rows: Rows) -> pa.Table:
    """Build an order updates table from ``(update_id, loading_date, *order_columns)`` rows."""
    table = make_string_table(
        ["loading_date", *ORDERS.columns], [row[1:] for row in rows]
    )
    update_ids = pa.array([row[0] for row in rows], pa.int64())
    return table.select([*ORDERS.columns, "loading_date"]).add_column(
        0, "update_id", update_ids
    )


def file_name(spec: TableSpec) -> str:
    """Return the standard file name for a table's CSV export."""
    return (
        f"{spec.name}.csv" if spec is TRANSLATIONS else f"shop_{spec.name}_dataset.csv"
    )


def render_csv(header: Iterable[str], rows: Rows, **writer_options) -> str:
    """Render a header and rows as CSV text using ``csv.writer``."""
    buffer = io.StringIO()
    csv.writer(buffer, **writer_options).writerows([list(header), *rows])
    return buffer.getvalue()


def render_csv_files(
    tables: Mapping[TableSpec, Rows] = SAMPLE_TABLES,
) -> dict[str, str]:
    """Render each table as CSV text, keyed by file name."""
    return {
        file_name(spec): render_csv(spec.columns, rows) for spec, rows in tables.items()
    }


def write_text_files(folder: Path, contents_by_name: Mapping[str, str]) -> str:
    """Write text files to a folder and return its path."""
    for name, content in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def make_archive_df(
    spark: SparkSession, deliveries: Mapping[int, Mapping[str, str]]
) -> DataFrame:
    """Build a source file archive DataFrame from ``{delivery_id: {file_name: content}}``."""
    return create_literal_df(spark, _make_archive_rows(deliveries), SOURCE_FILES.schema)


def write_exports(
    folder: Path | str, tables: Mapping[str, pa.Table], part: int = 0
) -> str:
    """Write one Parquet part file for each named export and return the folder path.

    Each file is written to a hidden path and then renamed, so a streaming reader never sees
    a partial file.
    """
    for name, table in tables.items():
        temp_path = Path(folder, f"{name}.parquet", ".draft")
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"part-{part}.parquet"))
    return str(folder)


@contextmanager
def failing_writes(path_ending: str) -> Iterator[None]:
    """Fail commits to paths ending in ``path_ending`` and assert the block raises that error."""

    def commit_or_fail(folder, *args, original_commit=CommittedFolder.commit):
        if folder.path.endswith(path_ending):
            raise OSError("no space left")
        return original_commit(folder, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="no space left"
    ):
        patch.setattr(CommittedFolder, "commit", commit_or_fail)
        yield


def shop_exports(
    folder: Path, tables: Mapping[TableSpec, Rows], updates: Rows = ()
) -> str:
    """Write the raw table and order update exports, leaving unspecified tables empty."""
    raw_tables = {
        f"raw_{spec.name}": make_string_table(spec.columns, tables.get(spec, []))
        for spec in TABLES
    }
    return write_exports(
        folder, raw_tables | {"order_updates": make_updates_table(updates)}
    )


def generate_dirty_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate all exports with many nulls, blanks, malformed values, duplicate rows and keys."""
    rng = random.Random(seed)
    row_counts = {ITEMS: 240, GEOLOCATION: 120, TRANSLATIONS: 4}
    tables = {
        f"raw_{spec.name}": make_string_table(
            spec.columns, _generate_dirty_rows(rng, spec, row_counts.get(spec, 60))
        )
        for spec in TABLES
    }
    updates = [
        (update_id, f"2023-01-0{rng.randint(2, 6)}", *row)
        for update_id, row in enumerate(_generate_dirty_rows(rng, ORDERS, 60))
    ]
    archive_rows = _make_archive_rows(
        {
            delivery_id: _generate_dirty_delivery(rng, delivery_id)
            for delivery_id in range(6)
        }
    )
    archive_columns = ["file_id", "delivery_id", "file_name", "arrived_at", "content"]
    reviews = tables["raw_order_reviews"]
    return tables | {
        "order_updates": make_updates_table(updates + updates[:10]),
        "survey_reviews": reviews.add_column(
            0, "response_id", pa.array(range(len(reviews)))
        ),
        "source_files": pa.table(
            list(zip(*archive_rows, strict=True)), names=archive_columns
        ),
    }


def _make_archive_rows(deliveries: Mapping[int, Mapping[str, str]]) -> list[tuple]:
    files = [
        (delivery_id, *file)
        for delivery_id, contents_by_name in deliveries.items()
        for file in contents_by_name.items()
    ]
    return [
        (file_id, delivery_id, name, _ARRIVAL_TIME + timedelta(hours=file_id), content)
        for file_id, (delivery_id, name, content) in enumerate(files)
    ]


def _generate_dirty_rows(
    rng: random.Random, spec: TableSpec, count: int
) -> list[tuple]:
    columns = spec.columns.items()
    rows = [
        tuple(_generate_dirty_value(rng, *column) for column in columns)
        for _ in range(count)
    ]
    return [*rows, *rows[: count // 6], (None,) * len(columns)]


def _generate_dirty_value(
    rng: random.Random, column: str, data_type: str
) -> str | None:
    random_value = rng.random()
    if random_value < 0.08:
        return None
    if random_value < 0.2:
        return rng.choice(_DIRTY_VALUES_BY_TYPE[data_type])
    if data_type == "timestamp":
        return str(
            datetime(2022, 1, 1) + timedelta(minutes=rng.randrange(365 * 24 * 60))
        )
    if data_type == "int":
        return str(rng.randint(1, 5))
    if data_type != "string":
        return str(rng.randrange(1, 256) / 64)
    if column.endswith("_id"):
        return f"{column[0]}{max(0, rng.randrange(-12, 36))}"
    return rng.choice(_VALUES_BY_COLUMN_SUFFIX[column.rpartition("_")[2]])


def _generate_dirty_delivery(rng: random.Random, delivery_id: int) -> dict[str, str]:
    """Generate one delivery's files with header drift and inconsistent field counts."""
    contents_by_name = {
        "promo.csv": "",
        "promo_dataset.csv": "código\n\n \n1",
        "old/a.csv": "a\n1",
    }
    for spec in TABLES[delivery_id // 4 :]:
        column_indices = rng.sample(
            range(len(spec.columns)), len(spec.columns) - delivery_id % 2
        )
        header, *rows = (
            [*(row[index] for index in column_indices), "extra"][
                : len(column_indices) + rng.randint(-1, 1)
            ]
            for row in [list(spec.columns), *_generate_dirty_rows(rng, spec, 8)]
            if not any(value and set(value) & set('"\\\n') for value in row)
        )
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n", "\r", "\n\n"])
        content = render_csv(header, rows, quoting=quoting, lineterminator=line_end)
        contents_by_name[file_name(spec)] = rng.choice(["", "\ufeff"]) + content
    return contents_by_name | {
        ".hidden.csv": "a\n1",
        "notes.txt": "a",
        "shop_a=b%.csv": "a,a,\n1,2,3",
    }
