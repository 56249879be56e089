"""Tests that ID packing is lossless and collision-free for arbitrary strings."""

from cartlake.operators.packing import pack_strings, pack_for_join, unpack_strings
from cartlake.session import create_local_dataframe
from tests.support import values

# Synthetic data: a valid hex ID and strings that almost match the ID format.
ID = "00ff1234567890abcdef1234567890ab"
TEXTS = [
    ID,
    ID.upper(),
    ID[:31],
    ID * 2,
    f"{ID}-7",
    f"{ID}é",
    f"{ID}\n",
    f" {ID}",
    f"\n{ID}",
]
TEXTS += ["61" * 16, "a" * 16, "\x01" + "a" * 16, "", "\x00", "são paulo", None]


def test_packing_round_trips_without_collisions(spark):
    df = create_local_dataframe(spark, enumerate(TEXTS), "n INT, id STRING")
    packed_df = pack_strings(df, ["n", "id"])
    assert packed_df.dtypes == [("n", "int"), ("id", "binary")]
    assert values(packed_df, "count(DISTINCT id)") == [len(TEXTS) - 1]
    assert values(unpack_strings(packed_df, ["id"])) == list(enumerate(TEXTS))


def test_pack_for_join_drops_null_join_keys(spark):
    df = create_local_dataframe(
        spark, [(None, ID), ("", None), (ID, "")], "key STRING, id STRING"
    )
    packed_df = pack_for_join(df, "key", df.columns)
    assert values(unpack_strings(packed_df, df.columns)) == [("", None), (ID, "")]


def test_only_full_hex_ids_pack_to_16_bytes(spark):
    # Synthetic data: strings of about 16 bytes, and IDs whose packed bytes could collide with them.
    ids = [ID, "00" * 16, "00" + "61" * 15, "01" + "61" * 15, "0202" + "61" * 14]
    prefixes = ("", "\x00", "\x01", "\x02", "\x02\x02", "é")
    strings = ids + [
        prefix + "a" * length for prefix in prefixes for length in range(12, 19)
    ]
    packed_df = pack_strings(
        create_local_dataframe(spark, enumerate(strings), "n INT, id STRING"), ["id"]
    )
    assert values(packed_df.filter("length(id) = 16"), "n") == list(range(len(ids)))
    assert values(packed_df, "count(DISTINCT id)") == [len(strings)]
    assert values(unpack_strings(packed_df, ["id"])) == list(enumerate(strings))
