"""Encoding of ticks as keyed JSON messages, and the decoding and validation rules shared by all jobs."""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import ISO_TIMESTAMPS, parse_iso
from tickwright.functions.numbers import nearest_cents
from tickwright.functions.strict_json import (
    parse_double,
    extract_fields_as_text,
    evaluate_once,
    parse_integer_part,
)
from tickwright.functions.symbols import MAX_SYMBOL_LENGTH, normalize_raw_symbol
from tickwright.schemas import MESSAGE_POSITION, TICK_COLUMNS, TICK_KEY

# Payload fields, in the order pollers write them.
PAYLOAD_FIELDS = ["symbol", "price", "volume", "timestamp"]
ARRIVAL_ORDER = ["appended_at", *MESSAGE_POSITION]
MAX_CENTS = 10**10 - 1

# Matches nearly all poller messages: plain ASCII that needs no unescaping, rounding or time zone conversion.
_FAST_PATH_PATTERN = (
    r'\A\{"symbol": ?"[ !#-\[\]-~]*+", ?"price": ?-?(?!0\d)\d{1,8}+(?:\.\d\d?)?, ?"volume": ?-?(?!0\d)\d{1,18}+, ?'
    r'"timestamp": ?"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(?:\.\d++)?Z"\}\z'
)


def encode(ticks: DataFrame, timestamp_col: str = "event_timestamp") -> DataFrame:
    """Encode each row as a JSON message keyed by symbol, using `timestamp_col` as the payload timestamp."""
    payload = F.struct(
        "symbol", "price", "volume", F.col(timestamp_col).alias("timestamp")
    )
    return ticks.select(
        F.col("symbol").cast("binary").alias("msg_key"),
        F.to_json(payload, ISO_TIMESTAMPS).cast("binary").alias("msg_value"),
    )


def _build_tick_struct(*values: Column, is_complete: Column) -> Column:
    return F.struct(
        *[value.alias(name) for name, value in zip(TICK_COLUMNS, values)],
        is_complete.alias("_complete")
    )


def _parse_tick_fast(tokens: Column) -> Column:
    """Parse a tick from a fast-path message that has been split on double quotes."""
    trim_chars = F.lit(":, ")
    return _build_tick_struct(
        normalize_raw_symbol(tokens[3]),
        F.btrim(tokens[6], trim_chars).cast("decimal(10,2)"),
        F.btrim(tokens[8], trim_chars).cast("bigint"),
        tokens[11].try_cast("timestamp"),
        is_complete=F.lit(True),
    )


def _parse_tick_json(text: Column) -> Column:
    """Parse a tick from arbitrary message text. Invalid fields become null, and malformed JSON yields a null tick."""

    def cents_to_price(cents: Column) -> Column:
        price = (cents.cast("bigint") * F.lit(Decimal("0.01"))).cast("decimal(10,2)")
        return F.when(F.abs(cents) <= MAX_CENTS, price)

    def parse_fields(fields: Column) -> Column:
        symbol, price, volume, timestamp = (fields[name] for name in PAYLOAD_FIELDS)
        tick = _build_tick_struct(
            normalize_raw_symbol(symbol),
            evaluate_once(
                evaluate_once(parse_double(price), nearest_cents), cents_to_price
            ),
            parse_integer_part(volume),
            parse_iso(timestamp),
            is_complete=F.concat(symbol, price, volume, timestamp).isNotNull(),
        )
        return F.when(fields.isNotNull(), tick)

    return evaluate_once(extract_fields_as_text(text, PAYLOAD_FIELDS), parse_fields)


@cache
def _build_classification_exprs() -> tuple[Column, Column, Column]:
    """Build the expressions for `classify`. They are large, so caching avoids rebuilding them for every micro-batch."""
    text = F.col("msg_value").cast("string")
    tokens = F.when(text.rlike(_FAST_PATH_PATTERN), F.split(text, '"'))
    tick = F.when(F.col("_pieces").isNotNull(), _parse_tick_fast(F.col("_pieces")))
    reject_reason = (
        F.when(F.col("_complete").isNull(), "malformed")
        .when(~F.col("_complete"), "missing_field")
        .when(F.length("symbol") > MAX_SYMBOL_LENGTH, "bad_symbol")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("volume").isNull(), "bad_volume")
        .when(F.col("event_timestamp").isNull(), "bad_timestamp")
    )
    return (
        tokens,
        tick.when(F.is_valid_utf8(text), _parse_tick_json(text)),
        reject_reason,
    )


def classify(messages: DataFrame) -> DataFrame:
    """Add typed tick columns and a `reject_reason`, which is null for valid messages.

    Message content can never fail the job. Zero and negative numbers are valid; the data quality checks report them.
    """
    tokens, tick, reject_reason = _build_classification_exprs()
    # The generator blocks predicate pushdown, so each message is decoded once regardless of downstream filters.
    decoded = messages.withColumn("_pieces", tokens).select(
        *messages.columns, F.inline(F.array(tick))
    )
    return decoded.withColumn("reject_reason", reject_reason).drop("_complete")


def is_valid() -> Column:
    """Return a predicate matching classified messages that passed validation."""
    return F.col("reject_reason").isNull()


def get_valid_ticks(classified: DataFrame) -> DataFrame:
    """Return the ticks from valid messages with their topic positions. Redelivered messages are not deduplicated."""
    return classified.filter(is_valid()).select(*ARRIVAL_ORDER, *TICK_COLUMNS)


def decode(messages: DataFrame) -> DataFrame:
    """Classify raw messages and return the valid ticks (see `get_valid_ticks`)."""
    return get_valid_ticks(classify(messages))


def rejects(classified: DataFrame) -> DataFrame:
    """Return the distinct invalid messages with their original bytes and reject reason."""
    invalid = classified.filter(~is_valid())
    return invalid.select(
        *MESSAGE_POSITION, "appended_at", "msg_key", "msg_value", "reject_reason"
    ).distinct()


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by symbol and event timestamp, keeping the first to arrive in the topic."""
    arrival = F.struct(*ARRIVAL_ORDER, "price", "volume")
    return (
        ticks.groupBy(*TICK_KEY)
        .agg(F.min(arrival).alias("arrival"))
        .select(*TICK_KEY, "arrival.*")
    )
