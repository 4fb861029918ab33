"""Declared tables: create them empty with their schema, and insert rows by column name.

The small business tables (companies, titles, credits, tracks, inventory)
come with declared column types. These helpers register such a table in
Spark's catalog as an external Parquet table at a given (shared) location,
and append rows to it. Spark does not enforce keys or NOT NULL on file
tables; :mod:`storelens.plans.quality` counts what the declarations would
reject.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.operators.ranking import row_numbers

# Declared schemas, as Spark DDL, in declaration order.
DECLARED = {
    "companies": (
        "company_id BIGINT, company_name STRING, industry STRING, revenue DOUBLE, employees INT, "
        "healthcare_benefits INT, paid_time_off_days INT, maternity_leave_weeks INT, "
        "avg_employee_tenure DOUBLE"),
    "catalog_titles": (
        "show_id STRING, type STRING, title STRING, country STRING, date_added TIMESTAMP_NTZ, "
        "release_year INT, rating STRING, duration STRING, listed_in STRING"),
    "title_people": "show_id STRING, director STRING, cast STRING",
    "track_features": (
        "id BIGINT, artist_name STRING, track_name STRING, track_id STRING, popularity INT, "
        "danceability DECIMAL(4,3), energy DECIMAL(4,3), song_key INT, loudness DECIMAL(5,3), "
        "song_mode INT, speechiness DECIMAL(5,4), acousticness DECIMAL(6,5), "
        "instrumentalness DECIMAL(8,7), liveness DECIMAL(5,4), valence DECIMAL(4,3), "
        "tempo DECIMAL(6,3), duration_ms INT, time_signature INT"),
    "survey_measures": (
        "indicator STRING, group_name STRING, state STRING, subgroup STRING, phase DECIMAL(10,0), "
        "time_period INT, time_period_label STRING, time_period_start STRING, time_period_end STRING, "
        "value DECIMAL(10,0), low_ci DECIMAL(10,0), high_ci DECIMAL(10,0), confidence_interval STRING, "
        "quartile_range STRING, quartile_number INT, suppression_flag INT"),
    "inventory_items": (
        "item_id BIGINT, item_name STRING, category STRING, price DECIMAL(10,2), "
        "stock_quantity INT, average_rating DECIMAL(3,2)"),
}

# Declared keys and NOT NULL columns, for the constraint checks.
KEYS = {"companies": "company_id", "track_features": "id", "inventory_items": "item_id"}
NOT_NULL = {"track_features": [c.split()[0] for c in DECLARED["track_features"].split(", ")]}


def declared_schema(name: str) -> StructType:
    """The declared schema of ``name`` as a StructType."""
    return StructType.fromDDL(DECLARED[name])


def create_typed_table(spark: SparkSession, name: str, path: str, schema: str | None = None,
                       table: str | None = None) -> DataFrame:
    """Register an empty external Parquet table with the declared (or given) schema.

    ``table`` is the catalog name (defaults to ``name``); the files live at
    ``path``. Returns the table.
    """
    table = table or name
    spark.catalog.createTable(table, path=path, source="parquet",
                              schema=StructType.fromDDL(schema or DECLARED[name]))
    return spark.table(table)


def insert_rows(spark: SparkSession, table: str, rows: Iterable[dict] | Iterable[Sequence],
                columns: Sequence[str] | None = None) -> None:
    """Append literal rows to a catalog table, matched to its columns by name.

    Rows are dicts, or tuples in the order of ``columns``; columns a row does
    not name are NULL.
    """
    target = spark.table(table)
    names = target.columns
    records = []
    for row in rows:
        values = row if isinstance(row, dict) else dict(zip(columns or names, row))
        records.append(tuple(values.get(c) for c in names))
    spark.createDataFrame(records, target.schema).write.insertInto(table)


def insert_from(table: str, rows: DataFrame) -> None:
    """Append ``rows`` to a catalog table by column name; columns that ``rows`` lacks are NULL."""
    target = rows.sparkSession.table(table)
    rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in target.schema]).write.insertInto(table)


def insert_with_new_keys(table: str, rows: DataFrame, key: str, order: Sequence[str | Column]) -> None:
    """Append ``rows`` under new values of ``key``, which go on without gaps from the table's largest.

    Rows are numbered by ``order``, which may use a ``key`` that they have
    already; the new one replaces it. Insert one batch at a time.
    """
    last = rows.sparkSession.table(table).agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    numbered = row_numbers(rows, order, "_new_key")
    insert_from(table, numbered.withColumn(key, F.col("_new_key") + last))
