"""Synthetic bronze rows with low-cardinality values to force duplicate keys and ranking ties.

String values are intentionally malformed.
"""

import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartlake.schemas import (
    INGESTED_AT,
    REFERENCE_FOLDER,
    SOURCES,
    UPDATED_AT,
    ColumnType,
    Source,
)
from tests.support import get_data_folder

ROWS_PER_SOURCE = 150

_VALUES = {
    ColumnType.NUMBER: [
        "1.5",
        " 20 ",
        "0",
        "7e1",
        "3.25",
        "-4",
        "99999",
        "12,50",
        "NaN",
        "",
        None,
    ],
    ColumnType.WHOLE: [
        "1",
        "1.0",
        "2",
        " 2 ",
        "2.5",
        "5",
        "99",
        "-1",
        "3000000000",
        "?",
        None,
    ],
    ColumnType.TIME: [
        *("2018-06-01 10:00:00", "2018-06-03T08:00:00.5", " 2018-07-09 ", "2018-05-20"),
        *("2018-02-30 00:00:00", "17/03/2018 14:05", "", None),
    ],
    ColumnType.TEXT: [
        "delivered",
        " Canceled ",
        "credit_card",
        "sp",
        "São\t",
        "😀'\\",
        "NA",
        "",
        None,
    ],
}
_IDS = [*"abcdefghijkl", "A", "a ", "a-1", "", None]
_DAYS = [date(2018, 6, 1), date(2018, 6, 2), date(2018, 8, 5), None]
_UPDATE_TIMESTAMPS = [datetime(2018, 6, 5), datetime(2020, 1, 1)]
_INGESTION_TIMESTAMPS = [
    f"2018-{month}-01T03:00:00.000001+00:00" for month in ("07", "08", "10")
]


def _make_edge_case_row(source: Source, choose) -> dict:
    row = {
        name: choose(
            _IDS
            if column_type is ColumnType.TEXT and name.endswith("_id")
            else _VALUES[column_type]
        )
        for name, column_type in source.columns.items()
    }
    if source.daily:
        row["order_date"] = choose(_DAYS)
    return row | {
        UPDATED_AT: choose(
            [*_UPDATE_TIMESTAMPS, None] if source.daily else _UPDATE_TIMESTAMPS
        ),
        INGESTED_AT: choose(_INGESTION_TIMESTAMPS),
        "_source_file": choose(["first.parquet", "second.parquet"]),
        "_batch_id": (
            choose(["2018-06-01", "2018-08-05", "?"])
            if source.daily
            else REFERENCE_FOLDER
        ),
    }


def make_edge_case_rows(source_name: str, n_rows: int = ROWS_PER_SOURCE) -> list[dict]:
    choose = random.Random(source_name).choice
    rows = [_make_edge_case_row(SOURCES[source_name], choose) for _ in range(n_rows)]
    return rows + rows[:5]


def write_sample_with_edge_cases(output_dir: Path) -> str:
    sample_dir = Path(get_data_folder("sf0.001"))
    for source in SOURCES.values():
        filename = f"{source.bronze_table}.parquet"
        sample_table = pq.read_table(sample_dir / filename)
        edge_case_table = pa.Table.from_pylist(
            make_edge_case_rows(source.name), sample_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]), output_dir / filename
        )
    for filename in (
        "archive_records.parquet",
        "ingest_control.parquet",
        "landing_batches.parquet",
    ):
        shutil.copyfile(sample_dir / filename, output_dir / filename)
    return str(output_dir)
