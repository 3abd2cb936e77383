"""Persisting job outputs on shared storage without ever deleting anything.

Paths go through Hadoop's FileSystem API, so the same code works on local disk, HDFS or an
object store. Each attempt of a step writes new folders under its own ``attempt=<id>`` and
records a commit marker last; readers use only committed attempts. A retried step therefore
neither removes the files of a failed attempt nor sees them, and a step that committed once is
skipped when replayed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(p)) if fs.exists(p) else []


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its _SUCCESS marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def new_attempt() -> str:
    """A fresh attempt id (starts with a letter so partition discovery keeps it a string)."""
    return "a" + uuid.uuid4().hex[:16]


def write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet to ``path``; by default the path must be new, so nothing is replaced.

    Zstandard stores the hexadecimal ids of installments in half their length; Spark's default does not.
    """
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def write_and_read(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Persist ``df`` and return the stored copy; this also cuts the lineage behind it."""
    write(df, path, mode)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, folder: str, name: str) -> str:
    """Leave ``df`` as table ``name`` in a folder that others read, once, and return its path.

    A finished table is kept as it is. What a failed run left is neither read nor removed: the table
    then gets a path of its own that starts with its name.
    """
    spark = df.sparkSession
    found = names(spark, folder)
    for part in found:
        if (part == name or part.startswith(f"{name}-")) and has_data(spark, f"{folder}/{part}"):
            return f"{folder}/{part}"
    path = f"{folder}/{name}-{new_attempt()}" if name in found else f"{folder}/{name}"
    write(df, path)
    return path


def commit(spark: SparkSession, folder: str, step: str, attempt: str, **fields) -> None:
    """Record that ``attempt`` finished ``step``: a one-row JSON under commits/step=/attempt=."""
    values = {"recorded": True, **{k: v for k, v in fields.items() if v is not None}}
    df = spark.createDataFrame([values]).coalesce(1)
    df.write.mode("errorifexists").json(f"{folder}/commits/step={step}/attempt={attempt}")


def committed_attempt(spark: SparkSession, folder: str, step: str) -> str | None:
    """The attempt that committed ``step`` (the first by name if several did), or None."""
    base = f"{folder}/commits/step={step}"
    for attempt in names(spark, base):
        if attempt.startswith("attempt=") and has_data(spark, f"{base}/{attempt}"):
            return attempt[len("attempt="):]
    return None


def commits(spark: SparkSession, folder: str) -> dict[str, dict]:
    """Committed steps: step -> {"attempt": ...} (the first attempt if several committed).

    Markers are found by listing the commits folder, so checking progress starts no Spark job;
    a marker whose write did not finish has no _SUCCESS file and does not count.
    """
    steps = [name[len("step="):] for name in names(spark, f"{folder}/commits") if name.startswith("step=")]
    found = {step: committed_attempt(spark, folder, step) for step in steps}
    return {step: {"attempt": attempt} for step, attempt in found.items() if attempt}


def newest(spark: SparkSession, folder: str, prefix: str) -> tuple[int, dict] | None:
    """The committed step ``prefix-N`` with the greatest N and the fields of its marker, or None.

    Older markers are not opened, however many there are.
    """
    start = f"step={prefix}-"
    numbers = [int(name[len(start):]) for name in names(spark, f"{folder}/commits") if name.startswith(start)]
    for number in sorted(numbers, reverse=True):
        if attempt := committed_attempt(spark, folder, f"{prefix}-{number}"):
            return number, {**marker(spark, folder, f"{prefix}-{number}", attempt), "attempt": attempt}
    return None


def marker(spark: SparkSession, folder: str, step: str, attempt: str) -> dict:
    """The fields recorded by a committed step's marker."""
    return spark.read.json(f"{folder}/commits/step={step}/attempt={attempt}").first().asDict()


def numbered(marks: dict[str, dict], prefix: str) -> dict[int, str]:
    """Steps named ``prefix-N``: N -> committed attempt."""
    return {int(step[len(prefix) + 1:]): m["attempt"] for step, m in marks.items() if step.startswith(f"{prefix}-")}


def committed_parts(spark: SparkSession, base: str, attempts: list[str]) -> DataFrame | None:
    """Rows of ``base`` (partitioned by .../attempt=) written by the given committed attempts."""
    if not attempts:
        return None
    return spark.read.parquet(base).where(F.col("attempt").isin(attempts)).drop("attempt")
