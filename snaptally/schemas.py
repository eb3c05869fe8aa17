"""Declared schemas of the stored tables and the delivery envelope.

Stored tables are read with these schemas instead of inferring them, so a scan
reads only the columns a plan needs and never depends on a file's footer.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EVENTS = _schema(
    ("eventId", StringType()),
    ("eventTime", TimestampNTZType()),
    ("eventProcessingTime", TimestampNTZType()),
    ("resourceId", StringType()),
    ("userId", StringType()),
    ("countryCode", StringType()),
)

RESOURCES = _schema(
    ("resourceId", StringType()),
    ("resourceName", StringType()),
    ("categoryId", StringType()),
    ("providerId", StringType()),
    ("promotion", BooleanType()),
    ("createdAt", TimestampNTZType()),
)

CATEGORIES = _schema(
    ("categoryId", StringType()),
    ("categoryName", StringType()),
)

USERS = _schema(
    ("userId", StringType()),
    ("name", StringType()),
    ("email", StringType()),
    ("age", LongType()),
)

# One delivered line: (entity, source, seq) names the delivery, payload is the
# request body as JSON text and createdAt the arrival time.
INTAKE = _schema(
    ("entity", StringType()),
    ("source", StringType()),
    ("seq", LongType()),
    ("payload", StringType()),
    ("createdAt", TimestampNTZType()),
)

# Stored table name -> declared schema.
TABLES = {
    "resource_events": EVENTS,
    "resources": RESOURCES,
    "categories": CATEGORIES,
    "app_users": USERS,
    "intake_records": INTAKE,
}

DELIVERY_KEY = ["entity", "source", "seq"]
