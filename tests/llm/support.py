"""Small test corpora and helpers for brute-force reference implementations. All texts here are synthetic."""

import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import get_data_dir, make_df

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n\n",
        " \t\r\n\x0b\x0c",
        "x",
        " padded \n",
        "a\x00b",
        "no\xa0break\u2003space \x1c\x85",
    ],
    *[
        "ÉTÉ été İ ǅ ß",
        "e\u0301 \u0301",
        "\U0001f600 漢字 \U0001f468\u200d\U0001f469",
        "#*$%&|<> a|b",
    ],
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INTERNAL_COLUMN_NAMES = "_held _key _row _pool _removed key node root row size digest count line lines n_chars kept weight"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return tokenize((text or "").translate(_LOWER_CASE))


def make_random_text(rng: Random, num_words: int, vocabulary: int = 50_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and internal columns."""
    return df.withColumns(
        dict.fromkeys([*column_names, *_INTERNAL_COLUMN_NAMES.split()], lit("extra"))
    )


def load_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table_name}.parquet").to_pylist()


def brute_force_components(
    num_nodes: int, is_linked: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)`` by comparing all pairs."""
    components = [{node} for node in range(num_nodes)]
    for left, right in combinations(range(num_nodes), 2):
        if components[left] is not components[right] and is_linked(left, right):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
