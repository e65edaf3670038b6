"""Schemas and constants shared by the feed's producers and consumers."""

TRAJECTORY_SCHEMA = (
    "name STRING, dn INT, orig STRING, dest STRING, t BIGINT, link STRING, "
    "x DOUBLE, s DOUBLE, v DOUBLE"
)
TRAJECTORY_COLUMNS = ("name", "dn", "orig", "dest", "t", "link", "x", "s", "v")

# Position message fields, in serialization order.
TEXT_FIELDS = ("name", "origin", "destination", "time", "link")
NUMBER_FIELDS = ("position", "spacing", "speed")
POSITION_FIELDS = TEXT_FIELDS + NUMBER_FIELDS

# Maps trajectory column names to position message field names.
COLUMN_TO_MESSAGE_FIELD = {
    "orig": "origin",
    "dest": "destination",
    "t": "time",
    "x": "position",
    "s": "spacing",
    "v": "speed",
}

# Sentinel link value for a vehicle that has not entered the network yet.
WAITING_LINK = "waiting_at_origin_node"

# A run lasts one hour and publishes positions to this topic every five seconds.
TICK_SECONDS = 5
RUN_SECONDS = 3600
POSITION_TOPIC = "vehicle_positions"

MESSAGE_SCHEMA = (
    "msg_partition BIGINT, msg_offset BIGINT, broker_ts TIMESTAMP, value BINARY"
)
COMMIT_SCHEMA = (
    "group_id STRING, msg_partition BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
)

RAW_STORE_SCHEMA = (
    "doc_id STRUCT<broker_ts: TIMESTAMP, msg_partition: BIGINT, msg_offset: BIGINT>, "
    "name STRING, origin STRING, destination STRING, time STRING, link STRING, "
    "position FLOAT, spacing FLOAT, speed FLOAT, "
    "stored_at TIMESTAMP, event_time TIMESTAMP, event_date DATE"
)
STATS_STORE_SCHEMA = (
    "time STRING, link STRING, vcount BIGINT, vspeed DOUBLE, speed_sum DOUBLE, speed_n BIGINT, "
    "stored_at TIMESTAMP, event_time TIMESTAMP, event_date DATE"
)
