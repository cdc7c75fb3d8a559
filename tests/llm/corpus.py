"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ther", "an", "ou", "sté", "rin", "ed", "wh", "po", "zu"]
# Names of the operators' output and intermediate columns, plus two that need quoting.
CLASHING_NAMES = [
    *[
        "checksum",
        "Result",
        "finding",
        "key_doc_id",
        "count",
        "score",
        "spans",
        "fingerprint",
        "first",
        "start",
    ],
    *[
        "words",
        "lines",
        "phrases",
        "line",
        "n_words",
        "kept",
        "licenses",
        "prediction",
        "address",
        "a.b",
        "c`d",
    ],
]


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: list[tuple], partitions: int = 3, **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples, padding rows shorter than ``columns`` with nulls."""
    records = [dict(zip(columns, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(partitions)


def make_documents(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    string, int64 = pa.string(), pa.int64()
    return table(
        spark,
        rows,
        partitions,
        doc_id=int64,
        text=string,
        lang=string,
        source=string,
        n_chars=int64,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def assert_columns_preserved(
    result_df: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    """Assert that each clashing column appears exactly once and that only those in ``replaced`` changed."""
    assert all(result_df.columns.count(name) == 1 for name in CLASHING_NAMES)
    row = result_df.first().asDict()
    assert {name for name in CLASHING_NAMES if row[name] != "mine"} == set(replaced)


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


# Nulls in every column, empty and very long texts, duplicate texts, a duplicate row and two texts sharing an ID.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n\x0b\x0c \n", "en", "b", 8),
    (4, generate_text(4, 70), "en", "a", None),
    (4, generate_text(4, 70), "en", "a", None),
    (5, generate_text(4, 70).title(), None, "c", 1),
    (6, generate_text(6, 30), "en", None, 1),
    (6, generate_text(4, 70), "en", "d", 1),
    (None, generate_text(6, 30), "en", "e", 1),
    (None, None, None, None, None),
    (
        -7,
        "Ünïcode\u00a0ΣΟΦΟΣ 漢字 🙂 nul\x00byte e\u0301 <|endoftext|> it's\u2028x",
        "en",
        "a",
        1,
    ),
    (8, "12345 ### 678", "en", "a", 13),
    (9, "ab " * 30_000, "en", "b", 1),
    (10, "z" * 70_000, "en", "b", 1),
    (
        11,
        "\n".join(generate_text(seed, 100) + "." for seed in range(100, 1900)),
        "en",
        "f",
        1,
    ),
    (2**62, "one", "en", "a", 3),
]
