"""Shared helpers: reading corpus tables and running Python over Arrow batches of columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopwright.session import shared_dir

# Rows handed to a Python function at once hold at most about this many bytes.
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read from there, so it is computed once."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows of about ``limit`` bytes; a longer single row stays whole."""
    rows = batch.num_rows
    step = max(1, rows * limit // max(batch.nbytes, limit))
    for start in range(0, rows, step):
        yield batch.slice(start, step)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """A text column as UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def add_columns(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[str],
    added: str,
    compute: Callable[..., Sequence[Sequence]],
) -> DataFrame:
    """Columns ``keep`` of ``df`` and the columns ``added`` (a DDL string) that ``compute`` makes.

    ``compute`` gets the Arrow arrays of ``inputs`` for a slice of rows and
    returns one sequence of values, row for row, per added column. Other
    columns of ``df`` are not read, so their names cannot clash.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    chosen = df.select(*dict.fromkeys([*keep, *inputs]))
    new = StructType.fromDDL(added)
    schema = StructType([chosen.schema[c] for c in keep] + new.fields)
    types = [f.type for f in to_arrow_schema(new)]
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                made = compute(*[part.column(part.schema.get_field_index(c)) for c in inputs])
                kept = [part.column(part.schema.get_field_index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *[pa.array(v, t) for v, t in zip(made, types, strict=True)]], names=names
                )

    return chosen.mapInArrow(run, schema)


def _rewrite(df: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """``df`` with every slice of rows changed by ``change``, which keeps the columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield change(part)

    return df.mapInArrow(run, df.schema)


def keep_rows(df: DataFrame, column: str, judge: Callable[[pa.Array], Sequence[bool]]) -> DataFrame:
    """The rows of ``df`` that ``judge`` accepts by their value in ``column``; any other columns pass through."""
    at = df.columns.index(column)
    return _rewrite(df, lambda part: part.filter(pa.array(judge(part.column(at)), pa.bool_())))


def replace_text(df: DataFrame, column: str, change: Callable[[str | None], str | None]) -> DataFrame:
    """``df`` with every text in ``column`` replaced by what ``change`` makes of it."""
    at = df.columns.index(column)

    def rewrite(part: pa.RecordBatch) -> pa.RecordBatch:
        made = pa.array([change(t) for t in part.column(at).to_pylist()], part.schema.field(at).type)
        return pa.RecordBatch.from_arrays([*part.columns[:at], made, *part.columns[at + 1 :]], schema=part.schema)

    return _rewrite(df, rewrite)
