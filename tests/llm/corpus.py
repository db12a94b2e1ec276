"""Small test corpora and helpers. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "  padded\tand\r\nbroken  up ",
    "no\u00a0break\u2003space ÉÀ 東京 \U0001f6a2 nul\x00byte \x1f \x85",
    "x" * 30_000,
]

# Column names that collide with the operators' internal columns or need special handling.
CLASHING_NAMES = [
    *"row key size score Rank node digest component block bucket copies target cut".split(),
    *"starts variant host paths found shard slot range cell vector pool n_words weight".split(),
    "dotted.name",
    "_details_doc_id",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 2_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CLASHING_NAMES])


def provided(table_name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a table in the provided dataset as row tuples."""
    arrow_table = pq.read_table(
        f"{get_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
