"""Test helpers for building small tables and files and comparing results."""

import csv
import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwork.plans.joins import BROADCAST_SETTING
from tillwork.sources import keyed_table
from tillwork.sources.tables import SCHEMAS, table_path

NO_BROADCAST = {BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def save_table(path: Path, schema: str, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def save_tables(directory: Path, tables: dict) -> str:
    for name, rows in tables.items():
        save_table(Path(table_path(str(directory), name)), name, rows)
    return str(directory)


def numbered(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def purchase_json(user_id: str, category: str | None) -> str:
    return json.dumps({"user_id": user_id, "category": category})


def save_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def list_part_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))


def read_csv_records(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def as_multiset(rows) -> Counter:
    """Return rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_stored_rows(directory: Path, *columns: str) -> Counter:
    return as_multiset(
        SparkSession.active().read.parquet(str(directory)).select(*(columns or "*"))
    )


def apply_column_function(func, texts) -> list:
    """Apply a column function to ``texts`` and return the results in input order."""
    df = make_df("place int, text string", enumerate(texts)).repartition(2)
    return [row[1] for row in sorted(df.select("place", func(F.col("text"))).collect())]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(data_dir, sql).columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual_sorted = actual.sort_by(sort_keys)
    expected_sorted = expected.sort_by(sort_keys)
    for field in actual.schema:
        values = expected_sorted[field.name].to_pylist()
        if field.type == pa.float64():
            values = [
                v if v is None else pytest.approx(v, rel=1e-14, abs=1e-9)
                for v in values
            ]
        assert actual_sorted[field.name].to_pylist() == values, field.name


@contextmanager
def stopped_at_commit(number: int, committed: bool = False):
    """Inject a failure at the block's ``number``-th commit and assert that the block raises.

    The failure occurs just after the write becomes visible if ``committed``, otherwise just before.
    """
    create_marker = keyed_table.create_marker
    calls = []

    def create_marker_with_failure(spark, location):
        calls.append(location)
        if committed or len(calls) != number:
            create_marker(spark, location)
        if len(calls) == number:
            raise OSError("the machine was switched off")

    with mock.patch.object(keyed_table, "create_marker", create_marker_with_failure):
        with pytest.raises(Exception, match="switched off"):
            yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run():
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    jvm_context = SparkSession.active().sparkContext._jsc.sc()
    scheduler, stages = jvm_context.dagScheduler(), []
    first_job_id = scheduler.numTotalJobs()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        jvm_context.statusTracker().getJobInfo,
        range(first_job_id, scheduler.numTotalJobs()),
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.get().stageIds()})
    attempts = map(jvm_context.statusStore().lastStageAttempt, stage_ids)
    stages += [stage for stage in attempts if stage.numCompleteTasks()]
