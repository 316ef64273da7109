"""The ticket record and the column lists the jobs share.

A ticket travels under two sets of names: the wire names used in CSV
headers and JSON message keys, and the snake-case names used in tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (table name, wire name, Spark SQL type) of the eighteen-field ticket record, in record order.
TICKET_FIELDS: list[tuple[str, str, str]] = [
    ("row_id", "_c0", "bigint"),
    ("summons_number", "Summons Number", "bigint"),
    ("plate_id", "Plate ID", "string"),
    ("registration_state", "Registration State", "string"),
    ("plate_type", "Plate Type", "string"),
    ("issue_date", "Issue Date", "string"),
    ("violation_code", "Violation Code", "int"),
    ("vehicle_body_type", "Vehicle Body Type", "string"),
    ("vehicle_make", "Vehicle Make", "string"),
    ("vehicle_expiration_date", "Vehicle Expiration Date", "int"),
    ("violation_time", "Violation Time", "string"),
    ("vehicle_color", "Vehicle Color", "string"),
    ("vehicle_year", "Vehicle Year", "double"),
    ("latitude", "Latitude", "double"),
    ("longitude", "Longitude", "double"),
    ("alert", "Alert", "int"),
    ("image_id", "ImageID", "string"),
    ("drone_id", "DroneID", "string"),
]

TICKET_COLUMNS = [name for name, _, _ in TICKET_FIELDS]
WIRE_NAME = {name: wire for name, wire, _ in TICKET_FIELDS}
SQL_TYPE = {name: sql for name, _, sql in TICKET_FIELDS}

# The archive read-back record: every ticket field but the image, all as text.
ARCHIVE_TEXT_FIELDS = [name for name in TICKET_COLUMNS if name != "image_id"]

# Numeric fields of the record that a publishable ticket must carry.
REQUIRED_NUMERIC = [
    "row_id", "summons_number", "violation_code", "vehicle_expiration_date",
    "vehicle_year", "latitude", "longitude", "alert",
]

# Wire keys a notification needs, in the order missing ones are reported.
NOTIFICATION_KEYS = [
    "Latitude", "Longitude", "Violation Time", "Summons Number", "DroneID",
    "Violation Code", "ImageID",
]

# Columns of the raw violation export, in file order; every one is text.
RAW_COLUMNS = [
    "summons_number", "plate_id", "registration_state", "plate_type", "issue_date",
    "violation_code", "vehicle_body_type", "vehicle_make", "issuing_agency",
    "street_name", "violation_county", "issuer_precinct", "vehicle_expiration_date",
    "violation_time", "vehicle_color", "vehicle_year", "latitude", "longitude",
]

# The fourteen raw columns a ticket keeps, in record order.
KEPT_RAW_COLUMNS = [
    "summons_number", "plate_id", "registration_state", "plate_type", "issue_date",
    "violation_code", "vehicle_body_type", "vehicle_make", "vehicle_expiration_date",
    "violation_time", "vehicle_color", "vehicle_year", "latitude", "longitude",
]
DROPPED_RAW_COLUMNS = [c for c in RAW_COLUMNS if c not in KEPT_RAW_COLUMNS]

# Wire names of the raw export's kept columns, as they appear in the source CSV header.
RAW_WIRE_NAME = {name: WIRE_NAME[name] for name in KEPT_RAW_COLUMNS}

# Device topic names.
DEVICE_TOPIC = "Drone_info"
STORAGE_TOPIC = "storage_info"
ALERT_TOPIC = "alert_info"
DEAD_LETTER_TOPIC = "dead_letter"


def _spark_type(sql: str) -> T.DataType:
    return {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
            "string": T.StringType()}[sql]


def ticket_schema() -> T.StructType:
    """The typed ticket table, all fields nullable."""
    return T.StructType([T.StructField(n, _spark_type(t), True) for n, _, t in TICKET_FIELDS])


def raw_schema() -> T.StructType:
    """The raw export: eighteen text columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def message_schema() -> T.StructType:
    """A record of the device topic as a stream source delivers it."""
    return T.StructType([
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ])


def archive_line_schema() -> T.StructType:
    """An archive line as a table row: file, 1-based line number and text."""
    return T.StructType([
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ])
