"""Explicit schemas for the inputs and the five star schema tables. No schema is inferred at load time."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
# Ticket times are wall-clock times with no time zone, so daylight saving never shifts or merges them.
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 43 fields of a ticket file, in the order in which the city publishes them.
TICKETS = schema_of(
    summons_number=BIGINT,
    plate_id=TEXT,
    registration_state=TEXT,
    plate_type=TEXT,
    issue_date=TEXT,
    violation_code=BIGINT,
    vehicle_body_type=TEXT,
    vehicle_make=TEXT,
    issuing_agency=TEXT,
    street_code1=INT,
    street_code2=INT,
    street_code3=INT,
    vehicle_expiration_date=TEXT,
    violation_location=INT,
    violation_precinct=INT,
    issuer_precinct=INT,
    issuer_code=BIGINT,
    issuer_command=TEXT,
    issuer_squad=TEXT,
    violation_time=TEXT,
    time_first_observed=TEXT,
    violation_county=TEXT,
    violation_in_front_of_or_opposite=TEXT,
    house_number=TEXT,
    street_name=TEXT,
    intersecting_street=TEXT,
    date_first_observed=TEXT,
    law_section=INT,
    sub_division=TEXT,
    violation_legal_code=TEXT,
    days_parking_in_effect=TEXT,
    from_hours_in_effect=TEXT,
    to_hours_in_effect=TEXT,
    vehicle_color=TEXT,
    unregistered_vehicle=INT,
    vehicle_year=INT,
    meter_number=TEXT,
    feet_from_curb=INT,
    violation_post_code=TEXT,
    violation_description=TEXT,
    no_standing_or_stopping_violation=TEXT,
    hydrant_violation=TEXT,
    double_parking_violation=TEXT,
)
TICKET_COLUMNS = tuple(TICKETS.names)
SUMMONS = "summons_number"

TICKET_BATCHES = schema_of(TICKETS, batch_no=INT)
FINES = schema_of(code=BIGINT, fine_amount=AMOUNT)
TEXT_LINES = schema_of(line_id=BIGINT, file_name=TEXT, line_no=BIGINT, line=TEXT)
TEXT_FILES = schema_of(file_name=TEXT, content=TEXT)
PAYMENTS = schema_of(
    payment_id=BIGINT,
    summons_number=BIGINT,
    paid_at=TIMESTAMP_NTZ,
    amount=AMOUNT,
    channel=TEXT,
)

# Star schema tables, with columns in storage order.
DIM_VEHICLE = schema_of(
    vehicle_sk=BIGINT,
    plate_id=TEXT,
    plate_type=TEXT,
    vehicle_body_type=TEXT,
    vehicle_make=TEXT,
    vehicle_expiration_date=TEXT,
    vehicle_color=TEXT,
    registration_state=TEXT,
    unregistered_vehicle=INT,
    vehicle_year=INT,
)
DIM_VIOLATION = schema_of(
    violation_sk=BIGINT,
    violation_code=BIGINT,
    violation_precinct=INT,
    violation_location=INT,
    violation_description=TEXT,
    violation_post_code=TEXT,
)
DIM_ISSUER = schema_of(
    issuer_sk=BIGINT,
    issuer_code=BIGINT,
    issuing_agency=TEXT,
    issuer_command=TEXT,
    issuer_squad=TEXT,
    issuer_precinct=INT,
)
DIM_TIME = schema_of(
    time_sk=BIGINT,
    event_time=TIMESTAMP_NTZ,
    weekday=TEXT,
    weekofyear=INT,
    hour=INT,
    day=INT,
    quarter=INT,
    month=INT,
    year=INT,
)
FACT_TICKETS = schema_of(
    issuer_sk=BIGINT,
    time_sk=BIGINT,
    vehicle_sk=BIGINT,
    fine_amount=AMOUNT,
    street_code1=INT,
    street_code2=INT,
    street_code3=INT,
    summons_number=BIGINT,
    plate_id=TEXT,
    time_first_observed=TEXT,
    house_number=TEXT,
    street_name=TEXT,
    intersecting_street=TEXT,
    date_first_observed=TEXT,
    law_section=INT,
    sub_division=TEXT,
    from_hours_in_effect=TEXT,
    to_hours_in_effect=TEXT,
    violation_sk=BIGINT,
    year=INT,
    month=INT,
)
