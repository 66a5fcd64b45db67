"""Test helpers for writing input tables and comparing results."""

import datetime as dt
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.learners import Boosting
from shelfcast.sources.tables import SCHEMAS

# A few boosting rounds with a high learning rate train in seconds and are accurate enough for tests.
SMALL_MODEL = Boosting(rounds=10, step_size=0.2)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def day(number: int) -> dt.date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return dt.date(2023, 12, 31) + dt.timedelta(days=number)


def write_tables(data_dir: Path, files: int = 1, **tables: Sequence[tuple]) -> str:
    """Append rows to the named input tables as new Parquet files and return the data directory."""
    for name, rows in tables.items():
        fields = [field.split() for field in SCHEMAS[name].split(",")]
        schema = pa.schema(
            [(column, ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            records = [
                dict(zip(schema.names, row, strict=True)) for row in rows[part::files]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                table_dir / f"{uuid.uuid4().hex}.parquet",
            )
    return str(data_dir)


def copy_folder_excluding(
    source_dir: Path, target_dir: Path, excluded: Sequence[str | Path]
) -> str:
    """Copy a directory, skipping entries that match an excluded path's basename, and return the new path."""
    return str(
        shutil.copytree(
            source_dir,
            target_dir,
            ignore=lambda *_: [Path(path).name for path in excluded],
        )
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point error. NaN is distinct from null."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    pd.testing.assert_frame_equal(
        _sort_rows(actual_table), _sort_rows(expected_table), rtol=1e-9, atol=1e-9
    )
    assert [c.null_count for c in actual_table.columns] == [
        c.null_count for c in expected_table.columns
    ]


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(integer_object_nulls=True)
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = pdf.round(dict.fromkeys(float_columns, 6))
    sorted_index = sort_keys.sort_values(
        [name for name in pdf if name not in float_columns] + float_columns
    ).index
    return pdf.loc[sorted_index].reset_index(drop=True)
