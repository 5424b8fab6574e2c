"""Small test corpora. All text defined here is synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.session import create_small_dataframe

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "fingerprint",
    "spans",
    "score",
    "salt",
    "held_out",
    "group",
    "count",
    "words",
    "document",
    "stays",
    "a.b c",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic text from synthetic words, some of them non-ASCII."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "pé", "ra", "so", "tü", "vi", "zo"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-4, "One"),
    (-5, "ÉCOLE\u00a0École İ K \U0001f600\x00 x\u2028y\x1cz"),
    (None, generate_text(901, 70)),
    (None, generate_text(902, 70)),
    (None, None),
    (-6, generate_text(903, 80)),
    (-6, generate_text(903, 80)),
    (-7, generate_text(904, 60)),
    (-7, generate_text(905, 60)),
    (-8, "a" * 3000),
    (-9, "la " * 900),
    (2**62, generate_text(906, 140_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned documents DataFrame with extra columns to expose name collisions."""
    docs = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
