"""Schemas for the input tables and for stored data shared by several jobs.

Every timestamp is a ``timestamp_ntz`` in UTC, so no result depends on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


EVENT_SCHEMA = build_schema(
    event_id=TEXT,
    ts=TIMESTAMP_NTZ,
    publisher_id=BIGINT,
    publisher_name=TEXT,
    publisher_traffic=TEXT,
    publisher_quality=TEXT,
    bid=INT,
    job_id=BIGINT,
    campaign_id=BIGINT,
    industry=TEXT,
    location=TEXT,
    impressions=INT,
    clicks=INT,
    apply_count=INT,
    cost=DOUBLE,
    quality_score=INT,
    device=TEXT,
    hour=INT,
    day_of_week=INT,
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

RAW_EVENT_SCHEMA = build_schema(
    EVENT_SCHEMA, ctr=DOUBLE, cpc=DOUBLE, cpa=DOUBLE, roi=DOUBLE
)
TRACKING_SCHEMA = build_schema(EVENT_SCHEMA, written_at=TIMESTAMP_NTZ)
TRACKING_WRITE_SCHEMA = build_schema(build_schema(write_id=BIGINT), TRACKING_SCHEMA)
EVENT_MESSAGE_SCHEMA = build_schema(
    message_id=BIGINT, received_at=TIMESTAMP_NTZ, payload=TEXT
)
AD_REPORT_SCHEMA = build_schema(
    event_id=TEXT,
    ts=TIMESTAMP_NTZ,
    publisher_id=BIGINT,
    job_id=BIGINT,
    bid=INT,
    impressions=INT,
    clicks=INT,
    apply_count=INT,
    quality_offset=DOUBLE,
    device=TEXT,
)
PUBLISHER_SCHEMA = build_schema(
    publisher_id=BIGINT,
    publisher_name=TEXT,
    publisher_traffic=TEXT,
    publisher_quality=TEXT,
    bid_lo=INT,
    bid_hi=INT,
)
JOB_POSTING_SCHEMA = build_schema(
    job_id=BIGINT, campaign_id=BIGINT, industry=TEXT, location=TEXT
)
CAMPAIGN_STATE_SCHEMA = build_schema(
    campaign_id=BIGINT,
    total_impressions=INT,
    total_clicks=INT,
    total_applies=INT,
    avg_ctr=DOUBLE,
    avg_cpc=DOUBLE,
    avg_cpa=DOUBLE,
    avg_roi=DOUBLE,
)
TRAFFIC_REVIEW_SCHEMA = build_schema(
    review_id=BIGINT, event_id=TEXT, reviewed_at=TIMESTAMP_NTZ, verdict=TEXT
)
TRAFFIC_TOTALS_SCHEMA = build_schema(
    event_count=BIGINT, impressions=BIGINT, clicks=BIGINT, applies=BIGINT, cost=DOUBLE
)

INPUT_TABLE_SCHEMAS = {
    "tracking": TRACKING_SCHEMA,
    "tracking_writes": TRACKING_WRITE_SCHEMA,
    "event_messages": EVENT_MESSAGE_SCHEMA,
    "ad_reports": AD_REPORT_SCHEMA,
    "publishers": PUBLISHER_SCHEMA,
    "job_postings": JOB_POSTING_SCHEMA,
    "campaign_state": CAMPAIGN_STATE_SCHEMA,
    "traffic_reviews": TRAFFIC_REVIEW_SCHEMA,
}

# Publisher and job attributes that are denormalized onto an event when it is created.
PUBLISHER_ATTRIBUTES = ("publisher_name", "publisher_traffic", "publisher_quality")
JOB_ATTRIBUTES = ("campaign_id", "industry", "location")

# Maximum lengths, in code points, of the text columns in the relational raw table.
MAX_TEXT_LENGTHS = {
    "publisher_name": 200,
    "publisher_traffic": 100,
    "publisher_quality": 100,
    "industry": 100,
    "location": 100,
    "device": 50,
}

TIERS = ("LOW", "MED", "HIGH")
DEVICES = ("mobile", "desktop")
