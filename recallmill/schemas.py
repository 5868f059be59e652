"""Schemas for the input tables and for the fact and event tables used downstream."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, columns: Iterable[str]) -> StructType:
    """Return a schema containing only the given columns."""
    return StructType([schema[name] for name in columns])


INITIATION_DATE_COLUMN = "recall_initiation_date"
DATE_COLUMNS = (
    INITIATION_DATE_COLUMN,
    "center_classification_date",
    "report_date",
    "termination_date",
)

# String fields of a record as returned by the API.
TEXT_COLUMNS = (
    "recall_number",
    "event_id",
    "status",
    "classification",
    "voluntary_mandated",
    "initial_firm_notification",
    "reason_for_recall",
    "recalling_firm",
    "city",
    "state",
    "country",
    "product_description",
    "product_quantity",
    "distribution_pattern",
    *DATE_COLUMNS,
)
TEXT_FIELDS = dict.fromkeys(TEXT_COLUMNS, TEXT)
RECORD_FIELDS = {
    **TEXT_FIELDS,
    "product_type": TEXT,
    "openfda": MapType(TEXT, ArrayType(TEXT)),
}

RECORD_SCHEMA = make_schema(**RECORD_FIELDS)
RAW_RECALLS_SCHEMA = make_schema(record_seq=LONG, **RECORD_FIELDS)

API_RESPONSES_SCHEMA = make_schema(
    response_id=LONG,
    run_id=LONG,
    range_year=INT,
    page_skip=INT,
    page_limit=INT,
    http_status=INT,
    received_at=TIMESTAMP_NTZ,
    body=TEXT,
)

PULL_MANIFESTS_SCHEMA = make_schema(
    pull_id=LONG,
    source_url=TEXT,
    pulled_at=TEXT,
    total_reported_by_api=LONG,
    years_covered=ArrayType(INT),
    pages=ArrayType(TEXT),
)

INPUT_SCHEMAS = {
    "raw_recalls": RAW_RECALLS_SCHEMA,
    "recall_updates": make_schema(update_id=LONG, seen_at=TIMESTAMP_NTZ, **TEXT_FIELDS),
    "api_responses": API_RESPONSES_SCHEMA,
    "raw_pages": make_schema(pull_id=LONG, file_name=TEXT, body=TEXT),
    "pull_manifests": PULL_MANIFESTS_SCHEMA,
    "date_corrections": make_schema(
        recall_number=TEXT, recall_initiation_date=TEXT, evidence=TEXT
    ),
    "reason_reviews": make_schema(review_id=LONG, record_seq=LONG, category=TEXT),
    "product_reviews": make_schema(review_id=LONG, record_seq=LONG, category=TEXT),
    "reason_rules": make_schema(
        rule_id=LONG, category=TEXT, rule_pattern=TEXT, draft_pattern=TEXT
    ),
    "state_codes": make_schema(state_code=TEXT, state_name=TEXT),
    "missing_tokens": make_schema(token=TEXT),
    "saved_selections": make_schema(
        selection_id=LONG,
        states=ArrayType(TEXT),
        categories=ArrayType(TEXT),
        date_from=DATE,
        date_to=DATE,
    ),
}

# The fact table: one row per raw record, with ``record_seq`` preserving source order.
RECALLS_SCHEMA = make_schema(
    record_seq=LONG,
    recall_number=TEXT,
    event_id=LONG,
    status=TEXT,
    classification=TEXT,
    voluntary_mandated=TEXT,
    initial_firm_notification=TEXT,
    reason_category=TEXT,
    reason_for_recall=TEXT,
    recalling_firm=TEXT,
    city=TEXT,
    state=TEXT,
    state_raw=TEXT,
    country=TEXT,
    product_description=TEXT,
    product_quantity=TEXT,
    distribution_pattern=TEXT,
    **dict.fromkeys(DATE_COLUMNS, DATE),
)

# The event table: one row per real-world incident.
EVENTS_SCHEMA = make_schema(
    event_id=LONG,
    num_recalls=LONG,
    status=TEXT,
    classification_primary=TEXT,
    distinct_classifications=LONG,
    reason_category_primary=TEXT,
    distinct_reason_categories=LONG,
    voluntary_mandated=TEXT,
    recalling_firm=TEXT,
    state=TEXT,
    country=TEXT,
    first_recall_initiation_date=DATE,
    last_recall_initiation_date=DATE,
    earliest_report_date=DATE,
    event_termination_date=DATE,
)
