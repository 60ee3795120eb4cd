"""Queries for ingesting topic messages and exports into the raw table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import audits, messages
from tickwright.plans import ingest
from tickwright.queries import common_sql as sql
from tickwright.schemas import MESSAGE_POSITION, TICK_COLUMNS, TICK_KEY
from tickwright.sources.inputs import read_input, read_messages
from tickwright.sources.raw import raw_table
from tickwright.sources.scratch import create_scratch_folder
from tickwright.sources.table import Table


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode(read_messages(spark, data_dir))


def _run_load_on_raw_copy(
    spark: SparkSession, data_dir: str, load: Callable[[Table, str], object]
) -> DataFrame:
    """Call `load` with a copy of the raw table and a quarantine path, and flag the inserted rows with `is_new`."""
    scratch_dir = create_scratch_folder(spark, "ingest")
    raw = raw_table(spark, f"{scratch_dir}/raw")
    ingest.import_ticks(raw, read_input(spark, data_dir, "raw_ticks"))
    previous_max_id = raw.progress(ingest.LAST_ID_KEY)
    load(raw, f"{scratch_dir}/quarantine")
    return raw.read().withColumn("is_new", F.col("id") > previous_max_id)


def tick_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message into a typed tick."""
    return _read_decoded_messages(spark, data_dir).drop("appended_at").distinct()


TICK_DECODE_SQL = f"WITH {sql.MESSAGES_CTE} SELECT * EXCLUDE (appended_at) FROM decoded"


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return their reject reasons and hex-encoded payloads."""
    quarantine = ingest.message_quarantine_table(
        spark, create_scratch_folder(spark, "quarantine")
    )
    quarantine.append(
        messages.rejects(messages.classify(read_messages(spark, data_dir)))
    )
    return quarantine.read().select(
        *MESSAGE_POSITION, "reject_reason", F.hex("msg_value").alias("value_hex")
    )


TICK_REJECTS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT msg_partition, msg_offset, reject_reason, hex(msg_value) AS value_hex
FROM classified WHERE reject_reason IS NOT NULL"""


def new_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return the ticks it would add to the raw table, with their message partitions and offsets."""
    existing_ticks = read_input(spark, data_dir, "raw_ticks")
    ticks_to_insert = messages.deduplicate_ticks(
        _read_decoded_messages(spark, data_dir)
    ).join(existing_ticks, TICK_KEY, "left_anti")
    return ticks_to_insert.select(*TICK_COLUMNS, *MESSAGE_POSITION)


NEW_TICKS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT symbol, price, volume, event_timestamp, msg_partition, msg_offset
FROM decoded ANTI JOIN raw_ticks USING (symbol, event_timestamp) QUALIFY {sql.IS_FIRST_ARRIVAL}"""


def tick_ingest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages into the raw table and return the full table with inserted rows flagged."""
    topic_messages = read_messages(spark, data_dir)
    return _run_load_on_raw_copy(
        spark,
        data_dir,
        lambda raw, path: ingest.load_messages(
            topic_messages, raw, ingest.message_quarantine_table(spark, path)
        ),
    )


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exported ticks into the raw table and return the full table with inserted rows flagged."""
    export = read_input(spark, data_dir, "tick_backfill")
    return _run_load_on_raw_copy(
        spark,
        data_dir,
        lambda raw, path: ingest.merge_export(
            export, raw, ingest.export_quarantine_table(spark, path)
        ),
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the writer consumer from its committed offsets and report the results per partition."""
    scratch_dir = create_scratch_folder(spark, "resume")
    raw = raw_table(spark, f"{scratch_dir}/raw")
    commits = ingest.commits_table(spark, f"{scratch_dir}/commits")
    ingest.import_ticks(raw, read_input(spark, data_dir, "raw_ticks"))
    commits.append(read_input(spark, data_dir, "offset_commits"))
    quarantine = ingest.message_quarantine_table(spark, f"{scratch_dir}/quarantine")
    return ingest.resume_ingest(
        read_messages(spark, data_dir), commits, raw, quarantine
    )


INGEST_RESUME_SQL = f"""
WITH {sql.MESSAGES_CTE},
starts AS (
    SELECT msg_partition, last(next_offset ORDER BY committed_at, next_offset) AS start_offset
    FROM offset_commits WHERE group_name = 'tick_writer' GROUP BY ALL
),
seen AS (
    SELECT *, coalesce(msg_offset >= start_offset, true) AS is_read
    FROM classified LEFT JOIN starts USING (msg_partition)
),
added AS (
    SELECT msg_partition, msg_offset, true AS is_added FROM seen ANTI JOIN raw_ticks USING (symbol, event_timestamp)
    WHERE is_read AND reject_reason IS NULL QUALIFY {sql.IS_FIRST_ARRIVAL}
)
SELECT msg_partition, start_offset, count(is_added) AS stored,
    count(*) FILTER (is_read AND reject_reason IS NULL AND is_added IS NULL) AS skipped,
    count(reject_reason) FILTER (is_read) AS rejected,
    coalesce(max(msg_offset) FILTER (is_read) + 1, start_offset) AS next_offset
FROM seen LEFT JOIN added USING (msg_partition, msg_offset) GROUP BY msg_partition, start_offset"""


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages a load would store and skip per symbol, without writing anything."""
    return audits.count_load_outcomes(
        _read_decoded_messages(spark, data_dir),
        read_input(spark, data_dir, "raw_ticks"),
    )


INGEST_OUTCOMES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT *, messages - already_stored - to_store AS repeated FROM (
    SELECT symbol, count(*) AS messages, count(id) AS already_stored,
        count(DISTINCT event_timestamp) FILTER (id IS NULL) AS to_store
    FROM decoded LEFT JOIN raw_ticks USING (symbol, event_timestamp) GROUP BY symbol
)"""


def topic_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published ticks that are missing from the raw table or stored with different values."""
    return audits.reconcile_with_topic(
        _read_decoded_messages(spark, data_dir),
        read_input(spark, data_dir, "raw_ticks"),
    )


TOPIC_TABLE_RECONCILIATION_SQL = f"""
WITH {sql.MESSAGES_CTE}, sent AS (FROM decoded QUALIFY {sql.IS_FIRST_ARRIVAL})
SELECT symbol, event_timestamp, if(id IS NULL, 'missing', 'differs') AS finding, msg_partition, msg_offset,
    sent.price AS message_price, sent.volume AS message_volume, kept.price AS stored_price, kept.volume AS stored_volume
FROM sent LEFT JOIN raw_ticks kept USING (symbol, event_timestamp)
WHERE id IS NULL OR sent.price <> kept.price OR sent.volume <> kept.volume"""
