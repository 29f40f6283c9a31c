"""Helpers for building small test corpora. All text defined here is synthetic."""

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chattrail.llm.corpus import TABLE_SCHEMAS

Row = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "shard",
    "words",
    "size",
    "start",
    "edits",
    "counts",
    "length",
    "offset",
    "copy",
    "a.b",
)


def prose(seed: int, words: int) -> str:
    """Generate sentences of random words. Texts from different seeds share no long passages."""
    rng = Random(seed)
    tokens = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(2, 8)))
        for _ in range(words)
    ]
    return (
        " ".join(word + rng.choice([""] * 8 + ["."]) for word in tokens).rstrip(".")
        + "."
    )


def perturb_words(text: str, seed: int, num_changes: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Build rows covering nulls, blanks, duplicate IDs, rows and texts, edit chains, shared passages and very long texts."""
    edit_chain = [prose(20, 120)]
    for step in range(25):
        edit_chain.append(
            perturb_words(Random(step).choice(edit_chain[-3:]), step, 1 + step % 3)
        )
    passage = prose(21, 70)
    long_text = prose(22, 40_000)
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\n\r\x0b\x0c",
            "one",
            "One",
            "one two three",
            "ÉTÉ été",
            "été été",
            "\0 \0\0",
        ),
        *(
            "😀" * 40,
            "😀" * 45,
            "a" * 3000,
            "a" * 60,
            "ab cd " * 500,
            "line one\n\nline one\n \nline one\nline two",
        ),
        *[prose(23, 90)] * 6,
        *(
            prose(23, 90).replace(" ", " \n "),
            prose(23, 90).upper(),
            " ".join(prose(23, 90).split()),
        ),
        *(perturb_words(prose(24, 30), seed, 1) for seed in range(8)),
        *(f"{prose(25, 60)} field{n} {prose(26, 60)}" for n in range(4)),
        *(f"{prose(27, 15)} field{n} {prose(28, 15)}" for n in range(3)),
        *(
            f"{prose(30 + n, 40)[:-1]} {passage[:-1]} {prose(50 + n, 40)}"
            for n in range(10)
        ),
        *edit_chain,
        *(long_text, perturb_words(long_text, 0, 30), f"{passage} {passage}"),
        *(prose(70 + n, 80) for n in range(10)),
    ]
    ids = Random(0).sample(range(-20, 500), len(texts))
    duplicate_id_rows = [(1000, prose(1, 50))] * 3 + [
        (1001, prose(2, 90)),
        (1001, perturb_words(prose(2, 90), 0, 1)),
        (1001, None),
    ]
    return [
        *zip(ids, texts),
        *duplicate_id_rows,
        (None, prose(1, 50)),
        (None, prose(3, 50)),
        (None, None),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, with other columns null and ``CONFLICTING_COLUMN_NAMES`` added."""
    return table(spark, rows, TABLE_SCHEMAS["documents"]).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def get_sample_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def query_sample(query: str, scale: str = "sf0.01") -> pa.Table:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{get_sample_dir(scale)}/{name}.parquet").create_view(
            name
        )
    return connection.sql(query).to_arrow_table()


def load_sample_rows(scale: str = "sf0.01") -> list[Row]:
    return [
        tuple(row.values())
        for row in query_sample("SELECT doc_id, text FROM documents", scale).to_pylist()
    ]
