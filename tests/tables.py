"""Helpers for building and writing small test input tables."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringback.schemas import TABLE_SCHEMAS


def write_tables(tables_dir: Path, **rows_by_table: Sequence) -> str:
    """Write every input table to ``tables_dir``; tables with no rows provided are empty."""
    for table_name in TABLE_SCHEMAS:
        add_rows(tables_dir, table_name, rows_by_table.get(table_name, []))
    return str(tables_dir)


def add_rows(tables_dir: Path | str, table_name: str, rows: Sequence) -> None:
    """Append rows, given as tuples or dictionaries, to a table as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_path = Path(tables_dir, f"{table_name}.parquet")
    table_path.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_path / f"{uuid4().hex}.parquet"
    )


def number(last_digits: int) -> str:
    """Return a synthetic phone number."""
    return str(79160000000 + last_digits)


def make_call(epoch_seconds: float | None, calling: int, called: int) -> tuple:
    """Build a row for a call between two synthetic numbers, using the default codes."""
    return (epoch_seconds, number(calling), number(called), 2, 2, 17)


def line(epoch_seconds: float, calling: int, called: int) -> str:
    """Format a ``make_call`` row as a comma-separated extract line."""
    return ",".join(map(str, make_call(epoch_seconds, calling, called)))


def extract(path: str, *lines: str) -> list[tuple]:
    """Build the ``extract_lines`` rows for one file."""
    return [(path, line_no, text) for line_no, text in enumerate(lines, 1)]


def make_attempt(
    source_file: str, frame_number: int, epoch_seconds: float, **overrides
) -> dict:
    """Build a valid call attempt packet, then apply any field ``overrides``."""
    return {
        "source_file": source_file,
        "frame_number": frame_number,
        "time_epoch": f"{epoch_seconds:.9f}",
        "calling_party_digits": [number(1)],
        "called_bcd_num": [number(2)],
        "event_type_bcsm": [2],
        "service_key": [2],
        "ext_basic_service_code": ["17"],
        "operation_local": [0],
        **overrides,
    }
