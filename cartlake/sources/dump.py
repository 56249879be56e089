"""Read the static CSV dump of the nine sources, preserving values as raw strings."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline

from cartlake.schemas import SOURCES

# Strings that represent null in the dump, in addition to the empty field.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Embedded quotes are escaped by doubling; backslashes are literal characters.
_CSV_OPTIONS = {"quote": '"', "escape": '"'}


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dump stored as a single Parquet table of raw CSV records, without headers."""
    reader = spark.read.schema("source_table STRING, csv_record STRING")
    return reader.parquet(f"{data_dir}/archive_records.parquet")


@dataclass(frozen=True)
class Dump:
    """A source reader that normalizes missing values to null and leaves the rest unchanged."""

    fields: Callable[[str], DataFrame]

    @classmethod
    def from_files(
        cls, spark: SparkSession, root: str, file_names: Mapping[str, str] | None = None
    ) -> "Dump":
        """Read `<root>/<source>.csv`, or the file, folder or glob given in `file_names`.

        Quoted fields may span lines, so each file is read by a single task. Split large sources
        into a folder of files, each with its own header.
        """

        def read_csv(source: str) -> DataFrame:
            file_name = (file_names or {}).get(source, f"{source}.csv")
            reader = spark.read.schema(SOURCES[source].dump_schema)
            return reader.csv(
                f"{root}/{file_name}", header=True, multiLine=True, **_CSV_OPTIONS
            )

        return cls(read_csv)

    @classmethod
    def from_records(cls, df: DataFrame) -> "Dump":
        """Parse a DataFrame with one `csv_record` per row, labeled by `source_table`."""

        def parse_records(source: str) -> DataFrame:
            parsed = from_csv("csv_record", SOURCES[source].dump_schema, _CSV_OPTIONS)
            # The `inline` generator blocks predicate pushdown, which would parse records twice.
            return df.filter(col("source_table") == source).select(
                inline(array(parsed))
            )

        return cls(parse_records)

    def read(self, source: str) -> DataFrame:
        null_tokens_sql = ", ".join(f"'{token}'" for token in ("", *NULL_TOKENS))
        return self.fields(source).selectExpr(
            *(
                f"if({c} IN ({null_tokens_sql}), NULL, {c}) AS {c}"
                for c in SOURCES[source].columns
            )
        )
