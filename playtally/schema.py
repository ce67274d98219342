"""Schemas for play events, topic messages and the lake."""

# The nine fields sent by a player client and their types. All are nullable.
PLAY_TYPES = {
    "song_id": "string",
    "title": "string",
    "artist": "string",
    "user_id": "string",
    "timestamp": "string",
    "duration_ms": "int",
    "completed": "boolean",
    "device": "string",
    "country": "string",
}

# Valid field values and the default topic for play events.
DEVICES = ("mobile", "desktop", "smart_speaker", "tablet")
COUNTRIES = ("US", "UK", "CA", "AU", "FR", "DE", "ES", "BR", "MX", "JP")
MIN_PLAY_DURATION_MS = 30_000
MAX_PLAY_DURATION_MS = 300_000
DEFAULT_TOPIC = "song-plays"

PLAY_FIELDS = tuple(PLAY_TYPES)
PLAY_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in PLAY_TYPES.items())
EVENT_COLUMNS = (*PLAY_FIELDS, "event_time")

PARTITION_COLUMNS = ("date", "hour")
LAKE_COLUMNS = (*EVENT_COLUMNS, *PARTITION_COLUMNS)
LAKE_SCHEMA = f"{PLAY_SCHEMA}, event_time timestamp, date date, hour int"

# A message is uniquely identified by its topic, partition and offset.
POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")
POSITION_SCHEMA = "topic string, msg_partition int, msg_offset bigint"
MESSAGE_COLUMNS = (
    *POSITION_COLUMNS,
    "msg_key",
    "msg_value",
    "broker_time",
    "timestamp_type",
)
MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, msg_key binary, msg_value binary, "
    "broker_time timestamp, timestamp_type int"
)

CATALOG_SCHEMA = "song_id string, title string, artist string, weight int"
