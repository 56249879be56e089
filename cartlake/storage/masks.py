"""Filter Parquet rows by position, so that the join key is the only data column shuffled.

A join on one column finds the row positions. A mask stores them as one bit per row, so it stays
small enough to broadcast even when the key values are far too large for that.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_BLOCK_COLUMNS = ("_part", "_file", "_block")
ROW_POSITION_COLUMNS = (*_BLOCK_COLUMNS, "_bit")
MASK_SCHEMA = "_part INT, _file STRING, _block BIGINT, _bits BIGINT"


def with_row_positions(scan_df: DataFrame, part_version: int) -> DataFrame:
    """Add `ROW_POSITION_COLUMNS`: folder version, file name, 64-row block and bit offset."""
    return scan_df.selectExpr(
        "*",
        f"{part_version} AS _part",
        "_metadata.file_name AS _file",
        "shiftright(_metadata.row_index, 6) AS _block",
        "int(_metadata.row_index & 63) AS _bit",
    )


def build_mask(df: DataFrame) -> DataFrame:
    """Aggregate row positions into a bitmask, with one row per non-empty block."""
    return df.groupBy(*_BLOCK_COLUMNS).agg(expr("bit_or(shiftleft(1L, _bit)) AS _bits"))


def union_masks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return a mask of the positions set in either input mask."""
    return (
        left.unionByName(right)
        .groupBy(*_BLOCK_COLUMNS)
        .agg(expr("bit_or(_bits) AS _bits"))
    )


def sort_by_file_position(mask: DataFrame) -> DataFrame:
    """Sort a mask within partitions for writing, as adjacent blocks compress far better."""
    return mask.sortWithinPartitions(*_BLOCK_COLUMNS)


def join_mask(df: DataFrame, mask: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) the rows whose positions are set in `mask`."""
    blocks = mask.selectExpr(
        *(f"{name} AS _mask{name}" for name in (*_BLOCK_COLUMNS, "_bits"))
    )
    same_block = " AND ".join(f"{name} = _mask{name}" for name in _BLOCK_COLUMNS)
    return df.join(blocks, expr(f"{same_block} AND getbit(_mask_bits, _bit) = 1"), how)
