"""Small test corpora. All texts are synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Null and duplicate IDs, duplicate rows, and null, empty, blank or non-ASCII texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9004, "the same id, another text"),
    (-5, "ÄÖ İi ß ﬁ x 漢字 😀 \x00 ▁   \x1c\x85"),
]

# Column names that the operators use internally.
CLASHING_NAMES = "row key doc found result host score kept digest first block cell set n_words matches cut_text copy spans".split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text``, extra string columns and ``CLASHING_NAMES``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    clashing_columns = {name: lit(f"own {name}") for name in CLASHING_NAMES}
    return spark.createDataFrame(table).repartition(3).withColumns(clashing_columns)


def random_text(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def ascii_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only A-Z."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())
