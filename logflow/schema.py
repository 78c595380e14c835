"""Fixed schemas: inputs are read with them, sinks are created with them."""

from pyspark.sql import types as T

# Fleet inventory, one row per validity period of a machine.
MACHINES = T.StructType([
    T.StructField("machine_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

# Landing manifest of rotated syslog files.
LOG_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Raw text of the landed files, one row per line.
LOG_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Messages as read from the log topic.
MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The seven columns of the log table. All nullable: error rows leave some unset.
LOG_ROW = T.StructType([
    T.StructField("time_stamp", T.TimestampType()),
    T.StructField("time_original", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("ident", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("message", T.StringType()),
])
LOG_COLUMNS = [f.name for f in LOG_ROW.fields]

# A log row routed to a shard table.
SHARDED_LOG_ROW = T.StructType(LOG_ROW.fields + [T.StructField("shard", T.StringType())])

# The string keys of a message payload that reach the log table, in the order
# their types are checked.
PAYLOAD_STRING_KEYS = ["time", "host", "ident", "environment", "role", "message"]

# A parsed syslog record, before enrichment.
SYSLOG_RECORD = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("ident", T.StringType()),
    T.StructField("pid", T.StringType()),
    T.StructField("message", T.StringType()),
])

# A published record: the line it comes from, its fields and the message text.
SHIPPED_RECORD = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("parsed_time", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("ident", T.StringType()),
    T.StructField("pid", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A published record of a line in another format than classic syslog.
RECOVERED_RECORD = T.StructType(
    SHIPPED_RECORD.fields[:2] + [T.StructField("format", T.StringType())] + SHIPPED_RECORD.fields[2:])

# A line with its file's manifest columns.
LANDED_LINE = T.StructType(LOG_LINES.fields + LOG_FILES.fields[1:])

# A log row with the landed line that it comes from.
LINE_LOG_ROW = T.StructType(LOG_LINES.fields[:2] + LOG_ROW.fields)

# A line that does not parse, with where it came from.
QUARANTINED_LINE = T.StructType(LOG_LINES.fields + [
    T.StructField("host", T.StringType()),
    T.StructField("path", T.StringType()),
])

TABLE_SCHEMAS = {
    "machines": MACHINES,
    "log_files": LOG_FILES,
    "log_lines": LOG_LINES,
    "messages": MESSAGES,
}
