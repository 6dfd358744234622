"""Writing result tables.

Parquet tables are immutable here: a job never updates rows in place. Each change
writes either a whole new table into a fresh folder, one partition folder of a
month-partitioned table, or appended files. Writers return the table read back from
storage, so callers continue from the stored rows and not from a recomputed plan.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellbooks.session import fresh_run_dir


def _writer(df: DataFrame, mode: str, partition_by: Sequence[str]) -> DataFrameWriter:
    """Rows of a partitioned table are brought together by partition first, large partitions
    split, so the number of files follows the data and not tasks times partitions."""
    if not partition_by:
        return df.write.mode(mode)
    return df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Empty the table at ``path`` and reload it with ``df`` (a full reload)."""
    _writer(df, "overwrite", partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside alone."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Writes inside remove the shuffle files behind them when they end, not when the driver happens
    to forget the plan, so a job of many steps needs the disk of its largest one. What was written
    must not be run itself again afterwards, but read. Python workers get 16 MB of rows at a time."""
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                             "spark.sql.execution.arrow.maxBytesPerBatch": "16m"})


class Steps:
    """Intermediate tables of one run, in a new folder that the run makes and clears itself.

    ``keep`` stores a table and returns it for reading. ``drop_since`` removes what was stored since a
    ``mark`` except given tables, so a long job holds on disk only what it still reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.names = spark, fresh_run_dir(spark, job), []
        self.kept: dict[str, DataFrame] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        name = f"step-{len(self.names)}"
        self.names.append(name)
        self.kept[name] = store_step(df, f"{self.folder}/{name}")
        return self.kept[name]

    def mark(self) -> int:
        return len(self.names)

    def drop_since(self, mark: int, *but: DataFrame) -> None:
        for name in self.names[mark:]:
            if name in self.kept and not any(self.kept[name] is df for df in but):
                del self.kept[name]
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def store_step(df: DataFrame, path: str) -> DataFrame:
    """Store an intermediate result in the new folder ``path`` and go on from the stored rows."""
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table at ``path``."""
    _writer(df, "append", partition_by).parquet(path)


def partition_value(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def replace_period(new_rows: DataFrame, table_path: str, period_col: str, period,
                   schema: T.StructType | None = None) -> DataFrame:
    """Replace one period of a table partitioned by ``period_col`` and keep the others.

    Only the folder of that period is rewritten. Rows of ``new_rows`` outside the
    period are refused with an error before anything is written. An empty
    ``new_rows`` leaves the period empty (dynamic partition overwrite would keep the
    old rows instead, so it is not used). The new rows are first staged in a folder
    of their own, so they may be derived from the very partition they replace.
    ``schema`` names the table's columns when it holds no period yet.
    """
    outside = new_rows.filter(~F.coalesce(F.col(period_col) == F.lit(period), F.lit(False)))
    if not outside.isEmpty():
        raise ValueError(f"replacement rows outside {period_col} = {period} refused")
    spark = new_rows.sparkSession
    stored_schema = schema or spark.read.parquet(table_path).schema
    data_cols = [f.name for f in stored_schema.fields if f.name != period_col]
    staging = f"{table_path.rstrip('/')}__staging-{uuid.uuid4().hex}"
    new_rows.select(*data_cols).write.mode("overwrite").parquet(staging)
    target = f"{table_path.rstrip('/')}/{period_col}={partition_value(period)}"
    spark.read.parquet(staging).write.mode("overwrite").parquet(target)
    return spark.read.schema(stored_schema).parquet(table_path)


AUDIT_SCHEMA = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("detail", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


def append_audit_events(spark: SparkSession, audit_path: str,
                        events: Iterable[tuple],
                        clock: dt.datetime | None = None) -> None:
    """Append load events ``(audit_id, event, branch, row_count[, detail])`` to an audit table."""
    at = clock or dt.datetime.now().replace(microsecond=0)
    rows = []
    for ev in events:
        a, e, b, n = ev[:4]
        detail = ev[4] if len(ev) > 4 else None
        rows.append((int(a), e, b, None if n is None else int(n), detail, at))
    append_rows(spark.createDataFrame(rows, AUDIT_SCHEMA), audit_path)


def conform_columns(df: DataFrame, spec: Sequence[tuple[str, str, int | None]]) -> DataFrame:
    """Fit ``df`` to a declared table: ``spec`` lists ``(column, type, max_length)``.

    Columns missing from ``df`` become typed NULLs and decimals are rounded to their
    declared scale by the cast. Length checks are left to :func:`length_violations`.
    """
    present = set(df.columns)
    cols = []
    for name, type_name, _ in spec:
        src = F.col(name) if name in present else F.lit(None)
        cols.append(src.cast(type_name).alias(name))
    return df.select(*cols)


def length_violations(spec: Sequence[tuple[str, str, int | None]]) -> Column:
    """An expression naming the first column whose value exceeds its declared length."""
    checks = [
        F.when(F.length(F.col(name)) > F.lit(limit), F.lit(f"{name} LONGER THAN {limit}"))
        for name, _, limit in spec if limit is not None
    ]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


# Levels of an outcome log row.
LEVEL_SUCCESS = 1
LEVEL_FAILURE = 2


def outcome_log(records: DataFrame, keys: Sequence[str],
                steps: Sequence[tuple[str, Column, Column, str, Column]],
                clock: dt.datetime) -> DataFrame:
    """One row per record and step that applies to it: level 1 for success, level 2 for
    failure with its reason, stamped with the run's clock.

    ``steps`` lists ``(step, applies, succeeded, success_text, failure_text)``; a
    record gets no row for a step whose ``applies`` is false or NULL. The rows come
    from exploding a small per-record array, so the log is built where the records
    are, in the same pass, without any shuffle.
    """
    entries = [
        F.when(F.coalesce(applies, F.lit(False)),
               F.struct(F.lit(step).alias("step"),
                        F.when(F.coalesce(ok, F.lit(False)), F.lit(LEVEL_SUCCESS))
                        .otherwise(F.lit(LEVEL_FAILURE)).alias("level_code"),
                        F.when(F.coalesce(ok, F.lit(False)), F.lit(success))
                        .otherwise(F.concat_ws(": ", F.lit(f"{step} failed"), failure)).alias("description")))
        for step, applies, ok, success, failure in steps]
    stamp = F.lit(clock.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (records.select(*keys, F.explode(F.array(*entries)).alias("_e"))
            .filter(F.col("_e").isNotNull())
            .select(*keys, "_e.*", stamp.alias("created_on")))
