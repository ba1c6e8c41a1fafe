"""Helpers for writing, reading and comparing small test tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.sources.job_output import get_current_output_path
from boxframe.sources.tables import SCHEMAS, table_path


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts (missing columns become null) or complete tuples in schema order."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def load(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def local(address):
    return Path(address.removeprefix("file:"))


def get_local_output_path(spark, output):
    return local(get_current_output_path(spark, output))


def read_output_rows(spark, output, name):
    """Collect the rows of a table from a job's current output."""
    return spark.read.parquet(
        f"{get_current_output_path(spark, output)}/{name}"
    ).collect()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections of rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def _row_sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]
