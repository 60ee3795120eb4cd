"""Register the staging view and the marts in the Spark catalog for dashboards and SQL users."""

import re
import threading
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickwright import schemas
from tickwright.sources.files import Folder
from tickwright.sources.inputs import create_empty_df
from tickwright.sources.raw import managed_raw_table
from tickwright.sources.scratch import write_parquet
from tickwright.sources.table import SWAPS_DIR, Table, partition_of

STAGING_VIEW = "staging.staged_ticks"
MART_NAMESPACE = "mart"
# Holds a zero-row file whose path sorts before all data files. A view over files infers its schema from the first one.
_PLACEHOLDER_PARTITION = "version=declared/event_month=none"

_catalog_lock = threading.Lock()


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _file_relation_sql(file_format: str, path: str) -> str:
    return f"{file_format}.`{path.replace('`', '``')}`"


def _create_namespace(spark: SparkSession, name: str, base_dir: str) -> None:
    namespace = name.rpartition(".")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_text(f'{base_dir}/{namespace}')}"
    )


def _live_rows_sql(raw: Table) -> str:
    """Return a SQL fragment for the rows in a raw table's live folders, initializing the table first if needed."""
    if not raw.root.exists(_PLACEHOLDER_PARTITION):
        write_parquet(
            create_empty_df(raw.spark, schemas.RAW_TICKS),
            f"{raw.root.path}/{_PLACEHOLDER_PARTITION}",
        )
    if not raw.exists():
        raw.commit()
    commit_log = _file_relation_sql("text", f"{raw.root.path}/{SWAPS_DIR}")
    commits_sql = f"SELECT inline(array(from_json(value, 'number bigint, folders array<string>'))) FROM {commit_log}"
    folder_expr = "concat('version=', version, '/event_month=', event_month)"
    is_live = f"array_contains((SELECT max_by(folders, number) FROM ({commits_sql})), {folder_expr})"
    return f"{_file_relation_sql('parquet', raw.root.path)} WHERE {is_live}"


def register_staging_view(
    spark: SparkSession, raw_path: str, base_dir: str, name: str = STAGING_VIEW
) -> None:
    """Create the staged ticks view with the raw table's declared types. A new namespace is located under `base_dir`.

    The view resolves the raw table's files at query time, so it reflects later loads without a refresh, even if it
    was created before the first load.
    """
    columns = {
        column.name: f"CAST({column.name} AS {column.dataType.simpleString()})"
        for column in StructType.fromDDL(schemas.RAW_TICKS)
    }
    columns["symbol"] = "CAST(upper(collate(trim(symbol), 'UNICODE')) AS string)"
    raw = managed_raw_table(spark, raw_path)
    source = (
        _live_rows_sql(raw)
        if raw
        else _file_relation_sql("parquet", Folder(spark, raw_path).path)
    )
    select_list = ", ".join(f"{expr} AS {column}" for column, expr in columns.items())
    with _catalog_lock:
        _create_namespace(spark, name, base_dir)
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {select_list} FROM {source}"
        )


def _create_external_table(table: Table, name: str) -> None:
    paths = {
        partition_of(folder): _text(f"{table.root.path}/{folder}")
        for folder in table.folders()
    }
    create_sql = f"CREATE TABLE {name} ({table.schema}) USING parquet"
    if not table.split:
        table.spark.sql(f"{create_sql} LOCATION {paths['']}")
        return
    table.spark.sql(
        f"{create_sql} PARTITIONED BY ({table.split.name}) LOCATION {_text(table.root.path)}"
    )
    if clauses := [
        f"PARTITION ({table.split.name} = {_text(key)}) LOCATION {path}"
        for key, path in paths.items()
    ]:
        table.spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def register_table(table: Table, name: str, base_dir: str) -> None:
    """Register a table's live folders in the catalog as a view over an external table.

    A new external table is fully created before a single statement repoints the view to it, so the view stays readable
    if the job is interrupted at any point. Dropping the previous external table does not delete any files.
    """
    spark = table.spark
    snapshot = f"{name}_{uuid4().hex}"
    with _catalog_lock:
        _create_namespace(spark, name, base_dir)
        definition = (
            spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
            if spark.catalog.tableExists(name)
            else None
        )
        previous = definition and re.search(
            rf"{re.escape(name)}_[0-9a-f]{{32}}", definition
        )
        if definition and not previous:
            raise ValueError(f"{name} exists and was not made by this library")
        _create_external_table(table, snapshot)
        spark.sql(
            f"{'ALTER' if previous else 'CREATE'} VIEW {name} AS SELECT * FROM {snapshot}"
        )
        if previous:
            spark.sql(f"DROP TABLE IF EXISTS {previous[0]}")
