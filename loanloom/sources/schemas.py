"""Schemas of the warehouse tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CREDITS = _build_schema(
    credit_hub_id=LongType(),
    credit_id=LongType(),
    customer_hub_id=LongType(),
    customer_id=LongType(),
    product_id=IntegerType(),
    disbursed_summ_lcy=MONEY,
    approved_period=IntegerType(),
    disb_date=DateType(),
    close_date=DateType(),
    officer_fullname=StringType(),
    branch_id=IntegerType(),
    office_id=IntegerType(),
)

# valid_from is inclusive and valid_to is exclusive. A null bound means unbounded.
CREDIT_STATES = _build_schema(
    state_id=LongType(),
    credit_hub_id=LongType(),
    credit_id=LongType(),
    valid_from=DateType(),
    valid_to=DateType(),
    som_balance=MONEY,
    percents_som=MONEY,
    overdue_days=IntegerType(),
    overdue_mainsumm_days=IntegerType(),
    loaded_at=TimestampNTZType(),
)

# Unlike a state's valid_to, an assignment's end_date is inclusive.
OFFICER_HISTORY = _build_schema(
    hub_id=LongType(),
    user_hub_id=LongType(),
    start_date=DateType(),
    end_date=DateType(),
    officer_type_id=IntegerType(),
)

BANK_USERS = _build_schema(hub_id=LongType(), fullname=StringType())

PAYMENT_SCHEDULE = _build_schema(
    hub_id=LongType(), pay_date=DateType(), main_summ=MONEY, percents_summ=MONEY
)

RESERVES = _build_schema(
    credit_hub_id=LongType(),
    credit_id=LongType(),
    end_month=DateType(),
    reserve_type_id=IntegerType(),
    reserve_type_name=StringType(),
    reserve_summ_n=MONEY,
    percents_reserve_summn=MONEY,
    reserve_reason=StringType(),
)

STATE_EXPORT = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    exported_at=TimestampNTZType(),
    raw_line=StringType(),
)

CREDIT_CHANGES = StructType(
    _build_schema(
        change_id=LongType(), op=StringType(), changed_at=TimestampNTZType()
    ).fields
    + CREDITS.fields
)

SCHEMAS = {
    "credits": CREDITS,
    "credit_states": CREDIT_STATES,
    "officer_history": OFFICER_HISTORY,
    "bank_users": BANK_USERS,
    "payment_schedule": PAYMENT_SCHEDULE,
    "reserves": RESERVES,
    "state_export": STATE_EXPORT,
    "credit_changes": CREDIT_CHANGES,
}

# Source tables for the marts; the other two are feeds of pending changes.
MART_SOURCES = (
    "credits",
    "credit_states",
    "officer_history",
    "bank_users",
    "payment_schedule",
    "reserves",
)
