"""Small synthetic corpora and pure-Python reference implementations shared across tests."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from cartlake.llm.queries import read_table
from cartlake.session import create_local_dataframe
from tests.support import get_data_folder

SAMPLE = "sf0.001"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "  padded  on both   sides ",
    "no\u00a0break\u2003and\u3000wide \u00a0  spaces\x1c\x85 too",
    "ÀÉÎ İstanbul straße 日本語 😀😀 e\u0301",
    "line\r\nline\r\nline\n\n\nline",
    "nul\x00byte \ufeffmark",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "fi", "go", "lu", "ma", "ni", "po", "ré", "su", "ta", "vo"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create one document per text, with IDs starting at 0."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    return create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(2)


def load_sample_texts(spark: SparkSession) -> list[str]:
    return [
        row.text
        for row in read_table(spark, get_data_folder(SAMPLE), "documents").collect()
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus a column whose name needs quoting and a map column."""
    extra_columns = {name: lit("clash") for name in (*names, "a.b c")}
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
