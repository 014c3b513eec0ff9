"""Synthetic test texts and vectors, with helpers for building operator inputs."""

from __future__ import annotations

import zlib
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringback.llm.queries import TABLES
from tests.comparing import assert_same_rows, rows_of

SYLLABLES = {
    "aa": "ka ri to mu na shi ko ra mi su".split(),
    "bb": "sch ung ein ver keit lich ö ge be tz".split(),
    "cc": "по ст ра ни ко ль ен ов за ть".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "12 + 30 = 42",
    "\x00 nul \x1c\x85  　 blanks",
    "Ǆ İ ß ſ K 👩‍👩‍👧 漢字かな ﻿�",
    "<|endoftext|> it's  two  spaces \n\n and a tail  ",
]


def prose(seed: int, words: int, language: str = "aa") -> str:
    rng, syllables = Random(seed), SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def turned(
    vector: np.ndarray, similarity: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return similarity * unit + np.sqrt(
        1 - similarity**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def to_arrow_table(rows, schema_ddl: str) -> pa.Table:
    """Convert tuples to an Arrow table, filling missing trailing fields with null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(output_dir: Path, **rows_by_table) -> str:
    """Write each corpus table as three Parquet files; omitted tables are written empty."""
    for table_name, schema_ddl in TABLES.items():
        (output_dir / f"{table_name}.parquet").mkdir()
        table_rows = list(rows_by_table.get(table_name, ()))
        for part in range(3):
            pq.write_table(
                to_arrow_table(table_rows[part::3], schema_ddl),
                output_dir / f"{table_name}.parquet/{part}.parquet",
            )
    return str(output_dir)


def read_rows(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name in TABLES:
            connection.register(
                table_name, pq.read_table(f"{tables_dir}/{table_name}.parquet")
            )
        return connection.sql(sql).to_arrow_table()


def assert_equals_sql(result_df, tables_dir: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(tables_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows_of(actual), rows_of(expected))
