"""Helpers for building small test corpora. All text in this directory is synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row digest page bits case context count node component spans found kept ids length piece"
    " offset sequence_id score language confidence matches _key _hash _salt a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no passage with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def corpus(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Build a (doc_id, text, ...) DataFrame in a few partitions, adding ``CONFLICTING_COLUMNS``."""
    docs_df = make_df(
        spark, f"doc_id bigint, text string {extra_schema}", rows
    ).coalesce(3)
    return docs_df.withColumns(
        {name: create_map(lit("a"), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, and null or duplicate IDs."""
    duplicate_row = (first_id + 5, generate_text(901, 120))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n"),
        (first_id + 3, "One wörd \x00 🙂"),
        (first_id + 4, generate_text(900, 30_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 6, generate_text(902, 90)),
        (first_id + 6, generate_text(903, 80)),
        (None, generate_text(904, 100)),
        (None, generate_text(905, 3)),
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
