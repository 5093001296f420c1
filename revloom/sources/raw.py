"""Declared schemas of the raw CRM exports and a reader that applies them.

Every property arrives as text; only export metadata (ids, version times,
archive flags) is typed.  Reading with a declared schema avoids schema
inference and keeps a missing property column as typed nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEAL_PROPERTIES = [
    "dealname", "amount", "dealstage", "pipeline", "closedate", "createdate",
    "hs_lastmodifieddate", "hs_owner_id", "hs_deal_stage_probability",
    "hs_forecast_category", "hs_is_closed", "hs_is_closed_won",
    "deal_currency_code", "hs_acv", "hs_arr", "hs_mrr", "hs_tcv",
    "closed_lost_reason", "notes_last_contacted", "notes_last_updated",
    "hs_next_step",
]

# Lifecycle stages in funnel order, after the implicit 'subscriber' start.
LIFECYCLE_STAGES = ["lead", "marketingqualifiedlead", "salesqualifiedlead", "opportunity", "customer"]

CONTACT_PROPERTIES = [
    "email", "firstname", "lastname", "lifecyclestage", "hs_lead_status",
    "hs_owner_id", "createdate", "hs_lastmodifieddate", "hs_analytics_source",
    "hs_analytics_source_data_1", "hs_analytics_source_data_2",
] + [f"hs_lifecyclestage_{s}_date" for s in LIFECYCLE_STAGES]

COMPANY_PROPERTIES = [
    "name", "domain", "industry", "annualrevenue", "numberofemployees",
    "hs_owner_id", "createdate", "hs_lastmodifieddate", "lifecyclestage",
    "hs_lead_status", "country", "city", "state",
]

ACTIVITY_TYPES = ["calls", "emails", "meetings", "notes", "tasks"]

ENGAGEMENT_PROPERTIES = [
    "hs_timestamp", "hs_owner_id", "hs_createdate", "hs_lastmodifieddate",
    "hs_call_direction", "hs_call_duration", "hs_call_status",
    "hs_email_direction", "hs_email_status", "hs_meeting_outcome",
    "hs_meeting_start_time", "hs_meeting_end_time", "hs_task_status",
    "hs_task_priority", "hs_body_preview",
]

# Properties each activity type carries besides the common ones.
ACTIVITY_TYPE_PROPERTIES = {
    "calls": ["hs_call_direction", "hs_call_duration", "hs_call_status"],
    "emails": ["hs_email_direction", "hs_email_status", "hs_body_preview"],
    "meetings": ["hs_meeting_outcome", "hs_meeting_start_time", "hs_meeting_end_time"],
    "notes": ["hs_body_preview"],
    "tasks": ["hs_task_status", "hs_task_priority"],
}
COMMON_ACTIVITY_PROPERTIES = ["hs_timestamp", "hs_owner_id", "hs_createdate", "hs_lastmodifieddate"]


def _text(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


_VERSION = [T.StructField("id", T.LongType()), T.StructField("updated_at", T.TimestampType())]

SCHEMAS: dict[str, T.StructType] = {
    "deals": T.StructType(_VERSION + _text(DEAL_PROPERTIES)),
    "deal_updates": T.StructType(
        _VERSION
        + [T.StructField("synced_at", T.TimestampType()), T.StructField("archived", T.BooleanType())]
        + _text(DEAL_PROPERTIES)
    ),
    "contacts": T.StructType(_VERSION + _text(CONTACT_PROPERTIES)),
    "companies": T.StructType(_VERSION + _text(COMPANY_PROPERTIES)),
    "engagements": T.StructType(
        _VERSION + [T.StructField("activity_type", T.StringType())] + _text(ENGAGEMENT_PROPERTIES)
    ),
    "associations": T.StructType([
        T.StructField("from_type", T.StringType()),
        T.StructField("from_id", T.LongType()),
        T.StructField("to_type", T.StringType()),
        T.StructField("to_id", T.LongType()),
        T.StructField("association_label", T.StringType()),
    ]),
    "stage_defs": T.StructType([
        T.StructField("object_type", T.StringType()),
        T.StructField("pipeline_id", T.StringType()),
        T.StructField("pipeline_label", T.StringType()),
        T.StructField("pipeline_order", T.IntegerType()),
        T.StructField("stage_id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("display_order", T.IntegerType()),
        T.StructField("probability", T.StringType()),
        T.StructField("is_closed", T.StringType()),
        T.StructField("is_won", T.StringType()),
        T.StructField("source_order", T.IntegerType()),
    ]),
    "owners": T.StructType([
        T.StructField("owner_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("teams", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "property_defs": T.StructType([
        T.StructField("object_type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("field_type", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("options", T.ArrayType(T.StructType([
            T.StructField("label", T.StringType()), T.StructField("value", T.StringType())]))),
        T.StructField("calculated", T.BooleanType()),
        T.StructField("has_unique_value", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]),
    "custom_records": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("properties", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
    ]),
    "questions": T.StructType([
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("asked_by", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "question_terms": T.StructType([
        T.StructField("term_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("term", T.StringType()),
    ]),
    "deal_stage_history": T.StructType([
        T.StructField("deal_id", T.LongType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("pipeline", T.StringType()),
        T.StructField("stage_id", T.StringType()),
        T.StructField("closedate", T.StringType()),
    ]),
    "quotas": T.StructType([
        T.StructField("owner_id", T.LongType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("period_end", T.TimestampType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "account_mrr": T.StructType([
        T.StructField("company_id", T.LongType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("currency", T.StringType()),
        T.StructField("mrr", T.StringType()),
    ]),
}


def read_export(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one export with its declared schema.

    Parquet, JSON lines and CSV with a header are accepted; in CSV, list and
    struct columns are JSON text.  Columns the file lacks come back as typed
    nulls and undeclared columns are not read, so the scan never infers a
    schema.
    """
    schema = SCHEMAS[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt not in ("json", "csv"):
        raise ValueError(f"unsupported export format: {fmt}")
    # Text exports carry times as text in any ISO-8601 or epoch-millisecond form;
    # they are parsed by the same rule as date properties.
    from revloom.functions.parse import parse_time, parse_tristate_flag

    if fmt == "json":
        times = {f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)}
        flat = T.StructType([T.StructField(f.name, T.StringType()) if f.name in times else f for f in schema.fields])
        df = spark.read.schema(flat).json(path)
        cols = [parse_time(c).alias(c) if c in times else F.col(c) for c in df.columns]
        return df.select(*cols)
    # CSV columns are matched by header name (a declared schema would be applied
    # by position) and every value is text; lists and structs are JSON text.
    df = spark.read.option("header", "true").option("multiLine", "true").csv(path)
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(parse_time(f.name).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.StructType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(parse_tristate_flag(f.name).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)
