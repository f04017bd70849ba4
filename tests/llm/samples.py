"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "doc",
        "row",
        "fingerprint",
        "first",
        "KEPT",
        "measures",
        "n_words",
        "verdict",
        "size",
        "rank",
        "copies",
    ),
    *(
        "kind",
        "value",
        "spans",
        "edits",
        "count",
        "hash",
        "item",
        "block",
        "host",
        "shape",
        "part",
        "_salt",
        "a.b",
    ),
)

_VOCABULARY = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "lmnrs", ("", "a", "en", "ito", "us"))
]
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / (rank + 10) for rank in range(len(_VOCABULARY)))
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic text from a synthetic vocabulary, with up to three sentences per line."""
    words = random.Random(seed).choices(
        _VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=num_words
    )
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    """Split text into lowercase words with non-alphanumeric characters removed."""
    return [
        normalized
        for word in split_words(text)
        if (normalized := "".join(filter(str.isalnum, word.lower())))
    ]


def make_edge_case_docs() -> list[Doc]:
    """Return documents with nulls, empty and very long texts, duplicate rows and IDs, and special characters."""
    return [
        Doc(9001, None),
        Doc(9002, ""),
        Doc(9003, " \t\r\n\x0b\x0c"),
        Doc(None, None, None, None),
        Doc(None, prose(9004)),
        Doc(None, prose(9005), None, None),
        Doc(9006, prose(9006, 40_000)),
        Doc(9007, "x" * 100_000),
        *[Doc(9008, prose(9008))] * 3,
        Doc(9009, prose(9009)),
        Doc(9009, prose(9010)),
        Doc(9011, "One"),
        Doc(9012, "  Two\x0bWORDS\n"),
        Doc(-9013, "Ünï çödé 😀 \x1c\x85 日本語 ÀÉ \x00 end\r\nend\r\nend"),
    ]


def table(
    spark: SparkSession,
    schema: str,
    rows: Iterable[Sequence],
    *,
    clashing: bool = False,
) -> DataFrame:
    """Create a three-partition DataFrame, adding ``CLASHING_COLUMNS`` and a map column if ``clashing`` is set."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(map(tuple, rows), struct_type))
    ).repartition(3)
    extra_columns = [
        *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS),
        F.expr("map('k', 1) AS tags"),
    ]
    return df.select("*", *extra_columns) if clashing else df


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return table(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        docs,
        clashing=True,
    )


def collect_docs(result_df: DataFrame) -> Counter[Doc]:
    """Collect a filter's output as document counts, asserting that ``CLASHING_COLUMNS`` are unchanged."""
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "extra" for row in rows for name in CLASHING_COLUMNS)
    return Counter(Doc(*(row[name] for name in Doc._fields)) for row in rows)


def stored(source_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()
    ]


def read_docs(source_dir: str) -> list[Doc]:
    return [Doc(*row) for row in stored(source_dir, "documents")]
