"""Helpers for building test tables and comparing results against Python values or DuckDB queries."""

from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import TimestampType

from clickweir.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def midnight(year, month, day):
    """Return the start of the given UTC day in epoch seconds."""
    return (date(year, month, day) - date(1970, 1, 1)).days * 86_400


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples. Timestamps are given as epoch seconds."""
    columns = {}
    for i, (name, dtype) in enumerate(column.split() for column in schema.split(",")):
        values = [row[i] for row in rows]
        if dtype == "timestamp":
            values = [
                None if seconds is None else round(seconds * 1_000_000)
                for seconds in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_data_dir(data_dir, **tables):
    """Write every table in `SCHEMAS` to `data_dir` as Parquet. Tables not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def add_seq(rows):
    """Prepend a 1-based `seq` to each row to record arrival order."""
    return [
        (seq, *(row if isinstance(row, tuple) else (row,)))
        for seq, row in enumerate(rows, 1)
    ]


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, converting timestamps to epoch seconds."""
    selected_df = df.select(*columns) if columns else df
    select_exprs = [
        (
            unix_micros(field.name) / 1_000_000
            if field.dataType == TimestampType()
            else col(field.name)
        )
        for field in selected_df.schema
    ]
    return sorted(
        map(tuple, selected_df.select(*select_exprs).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_broadcast_row_counts(df):
    """Execute `df` and return the row count of each broadcast exchange in its physical plan."""

    def collect_counts(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return collect_counts(plan.plan())
        counts = (
            [plan.metrics().apply("numOutputRows").value()]
            if plan.nodeName() == "BroadcastExchange"
            else []
        )
        return counts + [
            n
            for i in range(plan.children().size())
            for n in collect_counts(plan.children().apply(i))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


def connect_duckdb(data_dir):
    """Open a DuckDB connection with each table in `data_dir` registered as a view."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def query(data_dir, statement):
    return connect_duckdb(data_dir).sql(statement).fetchall()


def assert_matches_sql(df, statement, data_dir, allow_empty=False):
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    conn = connect_duckdb(data_dir)
    conn.register("actual", df.toArrow())
    conn.sql(f"CREATE TABLE expected AS {statement}")
    assert df.columns == conn.table("expected").columns
    assert allow_empty or conn.sql("SELECT count(*) FROM expected").fetchall() != [
        (0,)
    ], "nothing to compare"

    expr_templates = {"timestamp": '"{}"::TIMESTAMP', "double": 'round("{}", 10)'}
    columns = ", ".join(
        expr_templates.get(dtype, '"{}"').format(name) for name, dtype in df.dtypes
    )

    def diff_rows(left, right):
        return conn.sql(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} LIMIT 5"
        ).fetchall()

    assert (diff_rows("actual", "expected"), diff_rows("expected", "actual")) == (
        [],
        [],
    )


def area_under_roc(scores_and_labels):
    """Compute ROC AUC from `(score, label)` pairs, counting ties as 0.5."""
    positives = Counter(score for score, label in scores_and_labels if label)
    negatives = Counter(score for score, label in scores_and_labels if not label)
    u_stat = sum(
        p * n * (1 if a > b else 0.5 * (a == b))
        for a, p in positives.items()
        for b, n in negatives.items()
    )
    return u_stat / (positives.total() * negatives.total())
