"""Test data builders and reference implementations for the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n ",
    "x",
    "12 345 !!",
    "İß ǅ Ÿ é é 中文 😀\x00\x1f\x85",
    "word " * 60_000,
]
# Column names that the operators use internally.
HELPER_COLUMN_NAMES = "key node row found count draw place _key _found _fields _route _place _latest _count _identity".split()
SYLLABLES = {
    "aa": "ka lo mi tu ran pek sho".split(),
    "bb": "eur ois gé lè quai tre vau".split(),
    "cc": "sch ung ärt keit zwi pfo ich".split(),
}


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions. Omitted trailing columns default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with helper or output columns, plus one whose name needs quoting."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*HELPER_COLUMN_NAMES, *output_columns, "a.b c")
        }
    )


def conflicting_columns_preserved(rows: Sequence) -> bool:
    return all(
        row[name] == "mine" for row in rows for name in (*HELPER_COLUMN_NAMES, "a.b c")
    )


def prose(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def to_row_multiset(rows: Iterable, columns: str) -> Counter:
    """Return the rows as a multiset of tuples of the given space-separated columns."""
    return Counter(tuple(row[name] for name in columns.split()) for row in rows)


def compute_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return, for each index, the minimum ID in its connected component."""
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component = [start]
            for node in component:
                component += [
                    other
                    for other in range(len(ids))
                    if other not in component and has_edge(node, other)
                ]
            component_ids |= dict.fromkeys(
                component,
                min((ids[i] for i in component if ids[i] is not None), default=None),
            )
    return [component_ids[i] for i in range(len(ids))]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
