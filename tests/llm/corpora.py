"""Builders for small test corpora. All text, including the insults, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
# The operators' output and intermediate column names, added to inputs to test for collisions.
CONFLICTING_COLUMNS = """
    score predicted n_tokens n_words n_hit spans item_ids lang_pred evidence fingerprint piece_ids
    component_id node block word term shard row row_key target host path rule verdict _working
""".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    def random_word() -> str:
        punctuation = rng.choice([".", ",", *[""] * 10])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + punctuation

    return " ".join(random_word() for _ in range(n_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering null, blank and very long text, duplicates, and null or reused IDs."""
    rng = random.Random(3)
    duplicate_row = (-7, generate_text(rng, 30))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, "Ünï ÇODE 日本語 😀\x00 a\u00a0b İ"),
        (-5, generate_text(rng, 40_000)),
        (-6, "a" * 100_000),
        duplicate_row,
        duplicate_row,
        (-7, generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        (None, None),
        (2**63 - 1, "?!"),
    ]


def make_df(
    spark: SparkSession, rows: Sequence[tuple], **types: pa.DataType
) -> DataFrame:
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).coalesce(3)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_labels_df(
    spark: SparkSession, label_col: str, rows: Sequence[tuple]
) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), **{label_col: pa.int32()})


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )
