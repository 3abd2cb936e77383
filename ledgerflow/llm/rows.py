"""Run a Python function over a text column in Arrow batches of bounded size."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.pandas.types import to_arrow_schema

PACKAGE = Path(__file__).resolve().parents[1]
# Rows worked on at once; with texts of a few kilobytes that is a few megabytes.
ROWS = 512


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the session's Python workers, once per Spark application."""
    context = spark.sparkContext
    name = f"{PACKAGE.name}-{context.applicationId}.zip"
    if name in context._python_includes:
        return
    archive = Path(tempfile.mkdtemp(prefix="ledgerflow-")) / name
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(PACKAGE.rglob("*.py")):
            out.write(file, file.relative_to(PACKAGE.parent))
    context.addPyFile(str(archive))


def map_texts(df: DataFrame, column: str, added: T.StructType, make: Callable[[], Callable[[list], list[list]]], rows: int = ROWS) -> DataFrame:
    """``df`` without ``column`` and with the ``added`` columns, computed from its values.

    ``make()`` runs once per task and returns a function from a list of values (NULL: None) to one
    list per added column. It gets at most ``rows`` values at once. Columns of ``df`` that are named like
    an added one are replaced by it.
    """
    ship_package(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name != column and f.name not in added.names]
    out = T.StructType([*kept, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, schema = make(), to_arrow_schema(out)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values = compute(part.column(column).to_pylist())
                arrays = [part.column(f.name) for f in kept]
                arrays += [pa.array(v, type=schema.field(f.name).type) for f, v in zip(added.fields, values, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return df.mapInArrow(run, out)
