"""Pack hex ids as binary to roughly halve their shuffle size.

Most shuffled bytes are 32-digit hex ids, which Spark's shuffle codec cannot compress. A packed id
takes exactly 16 bytes, so Spark adds no padding. Any other string packs to a different length,
with a tag byte indicating whether it starts with a packed id or is stored verbatim. Packed values
are equal if and only if the original strings are, but sort order is not preserved.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_string_columns(df: DataFrame, columns: Collection[str]) -> list[str]:
    """Return the string columns among `columns`, which are the ones that can be packed."""
    return [name for name, dtype in df.dtypes if name in columns and dtype == "string"]


def pack_strings(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Pack the string columns among `columns`, preserving nulls."""
    return _transform_columns(df, get_string_columns(df, columns), _pack_expr)


def pack_for_join(df: DataFrame, key: str, columns: Collection[str]) -> DataFrame:
    """Pack like `pack_strings`, dropping rows with a null join key since they cannot match."""

    def pack_column(column: str) -> str:
        # If the packed key were nullable, Spark would pack it again for the scan's null filter.
        return (
            f"coalesce({_pack_expr(column)}, X'')"
            if column == f"`{key}`"
            else _pack_expr(column)
        )

    return _transform_columns(
        df.filter(f"`{key}` IS NOT NULL"), get_string_columns(df, columns), pack_column
    )


def unpack_strings(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Restore packed columns to their original strings."""
    return _transform_columns(df, columns, _unpack_expr)


def _transform_columns(
    df: DataFrame, columns: Collection[str], build_expr: Callable[[str], str]
) -> DataFrame:
    return df.withColumns({name: expr(build_expr(f"`{name}`")) for name in columns})


def _pack_expr(text: str) -> str:
    id_bytes = f"unhex(substring({text}, 1, 32))"
    # A 15-byte string gets a two-byte tag; with one byte it would be as long as a packed id.
    return f"""if({text} RLIKE '^[0-9a-f]{{32}}',
                  if(octet_length({text}) = 32,
                     {id_bytes},
                     concat(X'01', {id_bytes}, substring(binary({text}), 33))),
                  concat(if(octet_length({text}) = 15, X'0202', X'00'), binary({text})))"""


def _unpack_expr(value: str) -> str:
    return f"""CASE WHEN length({value}) = 16 THEN lower(hex({value}))
                    WHEN substring({value}, 1, 1) = X'00' THEN string(substring({value}, 2))
                    WHEN substring({value}, 1, 1) = X'02' THEN string(substring({value}, 3))
                    ELSE lower(hex(substring({value}, 2, 16))) || string(substring({value}, 18))
               END"""
