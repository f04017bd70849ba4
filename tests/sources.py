"""Helpers for building small source directories in tests. All data is synthetic."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, TimestampType

from creditloom.sources.schema import ALL_TABLES, Field
from creditloom.sources.store import TableStore

STATUSES = (
    "Current",
    "Fully Paid",
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
    "Default",
    "Charged Off",
)
STATUS_ID = {status: status_id for status_id, status in enumerate(STATUSES, start=1)}

_REQUIRED_DEFAULTS = {
    "borrower_id": 1,
    "application_id": 1,
    "source_system_code": "W",
    "external_application_key": "key",
    "application_date": "2015-06-01",
    "added_in": 1,
    "batch_id": 1,
    "is_deleted": False,
    "exported_at": "2021-07-01",
    "received_at": "2021-07-02",
}


def make_lookup_rows(lookup: str, *codes: str, **columns) -> list[dict]:
    """Build lookup table rows with sequential IDs starting at 1."""
    return [
        {"lookup_name": lookup, "code_id": code_id, "code": code, **columns}
        for code_id, code in enumerate(codes, start=1)
    ]


def make_dump_file(
    table: str, *row_literals: str, file: str | None = None, batch: int = 1
) -> dict:
    """Build a dump file record containing a single INSERT statement."""
    sql_text = f"-- export\nINSERT INTO `{table}` VALUES {','.join(row_literals)};\n"
    return {
        "file_name": file or f"{batch}/{table}.sql",
        "batch_id": batch,
        "source_table": table,
        "sql_text": sql_text,
    }


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts. Omitted columns get a default if required and are null otherwise."""
    table = ALL_TABLES[table_name]
    unknown_columns = {column for row in rows for column in row} - set(table.columns)
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    columns = {
        field.name: [_value(field, row) for row in rows] for field in table.fields
    }
    return pa.table(columns, schema=to_arrow_schema(table.schema))


def write_source(source_dir: Path, files: int = 1, **tables: Sequence[Mapping]) -> str:
    """Write all twelve tables, each as one Parquet file or a directory of part files. Omitted tables are empty."""
    for name in ALL_TABLES | tables:
        for part in range(files):
            path = source_dir / (
                f"{name}.parquet/{part}.parquet" if files > 1 else f"{name}.parquet"
            )
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])[part::files]), path
            )
    return str(source_dir)


@contextmanager
def other_ranges_untouched(
    store: TableStore, keys: Mapping[str, int]
) -> Iterator[None]:
    """Assert that, for each table in `keys`, the block reads or replaces only the range partition holding its key."""
    other_partitions = {}
    for name, key in keys.items():
        range_starts = {
            path: int(path.rpartition("=")[2]) for path in store.locations(name)
        }
        target_start = max(
            (start for start in range_starts.values() if start <= key), default=None
        )
        other_partitions[name] = {
            path for path, start in range_starts.items() if start != target_start
        }
        assert other_partitions[name]
    files = [
        file
        for paths in other_partitions.values()
        for path in paths
        for file in Path(path).glob("*.parquet")
    ]
    original_contents = [file.read_bytes() for file in files]
    for file in files:
        file.write_text("corrupted on purpose")
    yield
    for file, content in zip(files, original_contents, strict=True):
        file.write_bytes(content)
    assert all(
        paths <= set(store.locations(name)) for name, paths in other_partitions.items()
    )


def _value(field: Field, row: Mapping):
    value = (
        row[field.name]
        if field.name in row
        else _REQUIRED_DEFAULTS[field.name] if field.required else None
    )
    if value is not None and isinstance(field.type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(field.type, TimestampType):
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value
