from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartlake.models.warehouse import CUSTOMERS, Derived
from cartlake.plans.land import write_landing_from_dump, read_landing
from cartlake.schemas import SOURCES
from cartlake.session import create_local_dataframe
from cartlake.sources.bronze import open_bronze
from cartlake.sources.drifting import read_with_merged_schema
from cartlake.sources.dump import NULL_TOKENS, Dump
from cartlake.sources.fixture_csv import read_fixture, write_fixture
from cartlake.sources.landing import Landing, LandingMetadata
from cartlake.storage.files import Folder
from tests.shop import make_customer, frame, make_review
from tests.support import values

# Synthetic review comments covering common CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    *(
        "a, b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "one\ntwo",
        "one\r\ntwo",
        "end\r",
    ),
    *("  padded ", " ", "#hash", "007", "😀", "x" * 20_000),
]


def make_dump(spark, **records_by_source: list[str]) -> Dump:
    rows = [
        (source, record)
        for source, records in records_by_source.items()
        for record in records
    ]
    return Dump.from_records(
        create_local_dataframe(spark, rows, "source_table STRING, csv_record STRING")
    )


def test_schema_merge_lists_only_folders_with_type_conflicts(
    spark, tmp_path, monkeypatch
):
    for name, number in {"old/1": 1, "old/2": 2, "new/1": 2.5, "new/2": 3.5}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table({"n": [number]}), tmp_path / f"{name}.parquet")
    listed_paths, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or list_names(folder),
    )
    assert values(read_with_merged_schema(spark, str(tmp_path)), "n") == [
        1,
        2,
        2.5,
        3.5,
    ]
    assert listed_paths == [str(tmp_path)]


@pytest.mark.parametrize("form", ["files", "records"])
def test_dump_parses_csv_edge_cases_and_null_tokens(spark, tmp_path, form):
    texts = [*EDGE_CASE_TEXTS, *NULL_TOKENS, ""]
    records = [
        '{:03},"{}"'.format(n, text.replace('"', '""')) for n, text in enumerate(texts)
    ]
    if form == "files":
        lines = [",".join(SOURCES["sellers"].columns), *records]
        (tmp_path / "other name.csv").write_bytes("\n".join(lines).encode())
        dump = Dump.from_files(spark, str(tmp_path), {"sellers": "other name.csv"})
    else:
        dump = make_dump(spark, sellers=records)
    assert values(dump.read("sellers")) == [
        (f"{n:03}", text if text in EDGE_CASE_TEXTS else None, None, None)
        for n, text in enumerate(texts)
    ]


def test_dump_supports_crlf_line_endings(spark, tmp_path):
    (tmp_path / "sellers.csv").write_bytes(b"id,zip,city,state\r\ns1,01000,rio,RJ\r\n")
    assert values(Dump.from_files(spark, str(tmp_path)).read("sellers")) == [
        ("s1", "01000", "rio", "RJ")
    ]


def test_csv_fixture_round_trip_is_lossless(spark, folder):
    timestamp = datetime(2018, 6, 1, 2, 3, 4, 5)
    rows = [
        make_review(text, review_comment_message=text, updated_at=timestamp)
        for text in [*EDGE_CASE_TEXTS, "NA", "", None]
    ]
    reviews_df = frame(
        spark, "order_reviews", [*rows, make_review(order_date=None, updated_at=None)]
    )
    write_fixture(reviews_df, folder.path, "order_reviews")
    assert values(read_fixture(spark, folder.path, "order_reviews")) == values(
        reviews_df
    )


def test_files_with_schema_drift_are_merged_by_column_name(spark, tmp_path):
    (tmp_path / "later").mkdir()
    pq.write_table(pa.table({"id": ["a"]}), tmp_path / "1.parquet")
    pq.write_table(pa.table({"id": ["b"], "n": [2]}), tmp_path / "2.parquet")
    pq.write_table(pa.table({"n": [2.5], "id": ["c"]}), tmp_path / "3.parquet")
    pq.write_table(
        pa.table({"channel": ["app"], "id": ["d"]}), tmp_path / "later" / "4.parquet"
    )
    assert values(
        read_with_merged_schema(spark, str(tmp_path)), "id", "n", "channel"
    ) == [
        ("a", None, None),
        ("b", 2.0, None),
        ("c", 2.5, None),
        ("d", None, "app"),
    ]


def test_schema_merge_lists_only_folders_with_type_conflicts(
    spark, tmp_path, monkeypatch
):
    for name, number in {"old/1": 1, "old/2": 2, "new/1": 2.5, "new/2": 3.5}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table({"n": [number]}), tmp_path / f"{name}.parquet")
    listed_paths, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or list_names(folder),
    )
    assert values(read_with_merged_schema(spark, str(tmp_path)), "n") == [
        1,
        2,
        2.5,
        3.5,
    ]
    assert listed_paths == [str(tmp_path)]


@pytest.mark.parametrize("form", ["folder", "drifting", "catalog", "fixture"])
def test_all_bronze_formats_produce_same_silver_rows(spark, tmp_path, form):
    rows = [
        make_customer(customer_city=" São Paulo "),
        make_customer("c2", state="", customer_city=None),
    ]
    raw_df = frame(spark, "customers", rows)
    location = str(tmp_path)
    if form == "catalog":
        raw_df.write.saveAsTable("bronze_customers", path=location)
        location = "spark_catalog.default"
    elif form == "fixture":
        write_fixture(raw_df, location, "customers")
    else:
        raw_df.write.parquet(f"{location}/bronze_customers.parquet")
    silver_df = Derived(spark, open_bronze(spark, form, location)).read(CUSTOMERS)
    addresses = values(
        silver_df, "customer_zip_code_prefix", "customer_city", "customer_state"
    )
    assert addresses == [("01000", None, ""), ("01000", "são paulo", "SP")]


def test_unknown_bronze_format_raises(spark):
    with pytest.raises(ValueError, match="folder, drifting, catalog, fixture"):
        open_bronze(spark, "tape", "anywhere")


def test_landing_partitions_child_rows_by_order_date_and_drops_orphans(spark, folder):
    dump = make_dump(
        spark,
        orders=[
            "o1,c1,,2018-06-30 09:00:00,,,,2018-07-20",
            "o2,c2,,2018-07-03",
            "o3,c3,,junk",
        ],
        order_items=["o1,1,,,2018-07-02", "o2,1", "o2,1", "o3,1", "unknown,1"],
        customers=["c1,u1"],
        sellers=["s1"],
    )
    landing = write_landing_from_dump(dump, folder)
    source_dfs = read_landing(landing)
    assert landing.metadata() == LandingMetadata(
        date(2018, 6, 30), backfill_days=1, replay_days=1
    )
    assert values(source_dfs["order_items"], "order_id", "_batch_id", "updated_at") == [
        ("o1", "2018-06-30", datetime(2018, 7, 2)),
        *[("o2", "2018-07-03", datetime(2018, 7, 3))] * 2,
    ]
    assert values(source_dfs["customers"], "updated_at") == [datetime(2018, 7, 20)]
    assert values(source_dfs["sellers"], "_batch_id", "year(updated_at)") == [
        ("_reference", 2016)
    ]
    assert source_dfs["order_reviews"].isEmpty()


def test_landing_overwrites_previous_data_and_simulates_late_updates(spark, folder):
    write_landing_from_dump(make_dump(spark, orders=["gone,c0,,2017-01-01"]), folder)
    orders = ["o0,c0,,2018-06-01", "o1,c1,,2018-07-02", "o2,c2,,2018-07-05"]
    write_landing_from_dump(
        make_dump(spark, orders=orders, customers=["c1,u1", "c2,u2"]),
        folder,
        late_days=3,
    )

    landing = Landing.open(spark, folder.path)
    assert landing.feed("orders").folders()[0] == "2018-06-01"
    assert landing.metadata().replay_days == 3
    late_dfs = read_landing(landing, only=["2018-07-06"])
    expected = [("c1", date(2018, 7, 2), datetime(2018, 7, 6, 12))]
    for source in ("orders", "customers"):
        assert (
            values(late_dfs[source], "customer_id", "order_date", "updated_at")
            == expected
        )


@pytest.mark.parametrize("source", ["orders", "products"])
def test_landing_files_compress_ids(spark, folder, source):
    feed = Landing(folder).feed(source)
    num_rows = 5000
    df = spark.range(0, num_rows, 1, 1).selectExpr("md5(string(id)) AS id")
    feed.write(df.selectExpr("id", "DATE '2018-06-01' AS batch"))
    files = list(Path(feed.location.path).rglob("part-*.parquet"))
    assert 0 < sum(file.stat().st_size for file in files) < 24 * num_rows
