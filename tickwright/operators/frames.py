"""Unpivot the quote vendor's wide frames, which have one column per ticker and field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.schemas import BAR_VALUES

# Maps each bar column to the vendor's field name.
VENDOR_FIELDS = dict(zip(BAR_VALUES, ["Open", "High", "Low", "Close", "Volume"]))


def _last_index(reversed_array: Column, item: Column) -> Column:
    """Given a reversed array, return the last zero-based index of `item` in the original, or null if it is absent."""
    return (
        F.size(reversed_array)
        - F.nullif(F.array_position(reversed_array, item), F.lit(0))
    ).cast("int")


def unpivot(frames: DataFrame) -> DataFrame:
    """Unpivot to one bar per frame, requested ticker and minute, without a shuffle.

    A header without a ticker defaults to the requested ticker if there is only one. Duplicate headers and minutes
    resolve to their last occurrence, and bars whose values are all null are dropped.
    """
    tickers = F.array_distinct(F.array_remove(F.split("requested", " "), ""))
    default_ticker = F.when(F.size("tickers") == 1, F.get("tickers", 0))

    def format_header(ticker: Column, field: Column) -> Column:
        return F.concat(ticker, F.lit(" "), field)

    def get_cell_indices(ticker: Column) -> Column:
        indices = [
            _last_index(F.col("headers"), format_header(ticker, F.lit(field))).alias(
                column
            )
            for column, field in VENDOR_FIELDS.items()
        ]
        return F.struct(ticker.alias("symbol"), *indices)

    qualified_headers = F.transform(
        "headers",
        lambda header: format_header(
            F.coalesce(header["ticker"], default_ticker), header["field"]
        ),
    )
    with_reversed_arrays = frames.withColumn("tickers", tickers).withColumns(
        {
            "headers": F.reverse(qualified_headers),
            "minutes": F.reverse("bar_rows.bar_timestamp"),
        }
    )
    deduplicated_rows = F.filter(
        "bar_rows",
        lambda row, index: index == _last_index(F.col("minutes"), row["bar_timestamp"]),
    )
    with_layout = with_reversed_arrays.select(
        "frame_id",
        "fetched_at",
        F.transform("tickers", get_cell_indices).alias("layout"),
        deduplicated_rows.alias("entries"),
    )
    # Use outer generators; otherwise Spark recomputes each array just to check that it is not empty.
    exploded = with_layout.select("*", F.inline_outer("entries")).select(
        "*", F.inline_outer("layout")
    )
    values = [
        F.nanvl(F.get("cells", F.col(column)), F.lit(None)).alias(column)
        for column in BAR_VALUES
    ]
    bars = exploded.select("frame_id", "symbol", "bar_timestamp", *values, "fetched_at")
    return bars.dropna(how="all", subset=BAR_VALUES)
