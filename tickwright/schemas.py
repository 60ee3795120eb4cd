"""Explicit schemas for the input tables. No reader uses schema inference."""

RAW_TICKS = "id bigint, symbol string, price decimal(10,2), volume bigint, event_timestamp timestamp, ingested_at timestamp"
TICK_MESSAGES = "msg_partition bigint, msg_offset bigint, appended_at timestamp, msg_key binary, msg_value binary"
MINUTE_BARS = (
    "symbol string, bar_timestamp timestamp, open_price double, high_price double, low_price double, "
    "close_price double, volume double, fetched_at timestamp"
)
VENDOR_FRAMES = (
    "frame_id bigint, requested string, fetched_at timestamp, headers array<struct<ticker string, field string>>, "
    "bar_rows array<struct<bar_timestamp timestamp, cells array<double>>>"
)
WATCHLISTS = "watchlist_id bigint, symbols string"
HEALTH_PROBES = "probe_id bigint, consumer_id bigint, probed_at timestamp, http_code int, body string"
OFFSET_COMMITS = "group_name string, msg_partition bigint, next_offset bigint, committed_at timestamp"
PANEL_REQUESTS = "request_id bigint, requested_at timestamp, symbol string, range_start timestamp, range_end timestamp"

INPUTS = {
    "raw_ticks": RAW_TICKS,
    "tick_backfill": RAW_TICKS,
    "tick_messages": TICK_MESSAGES,
    "minute_bars": MINUTE_BARS,
    "vendor_frames": VENDOR_FRAMES,
    "watchlists": WATCHLISTS,
    "health_probes": HEALTH_PROBES,
    "offset_commits": OFFSET_COMMITS,
    "panel_requests": PANEL_REQUESTS,
}

RAW_COLUMNS = ["id", "symbol", "price", "volume", "event_timestamp", "ingested_at"]
TICK_COLUMNS = ["symbol", "price", "volume", "event_timestamp"]
TICK_KEY = ["symbol", "event_timestamp"]
MESSAGE_POSITION = ["msg_partition", "msg_offset"]
BAR_KEY = ["symbol", "bar_timestamp"]
BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]
