"""Input table schemas and the mapping from CSV headers to column names."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAY_KEY = ["store_id", "sale_date"]


@dataclass(frozen=True)
class Field:
    """A typed column and its CSV header name.

    ``fault`` is the rejection reason for lines where the value cannot be parsed. If it is ``None``, the
    value becomes null instead. A ``key`` field must also be non-blank.
    """

    header: str
    name: str
    data_type: DataType
    fault: str | None = "bad_number"
    key: bool = False


# Required columns in sales and store files.
SALES_FIELDS = (
    Field("Store", "store_id", LongType(), "bad_store", key=True),
    Field("DayOfWeek", "day_of_week", IntegerType()),
    Field("Date", "sale_date", DateType(), "bad_date", key=True),
    Field("Sales", "sales_amount", DoubleType()),
    Field("Customers", "customers", LongType()),
    Field("Open", "is_open", IntegerType()),
    Field("Promo", "promo", IntegerType()),
    Field("StateHoliday", "state_holiday", StringType(), fault=None),
    Field("SchoolHoliday", "school_holiday", IntegerType()),
)
STORE_FIELDS = (
    Field("Store", "store_id", LongType(), "bad_store", key=True),
    Field("StoreType", "store_type", StringType(), fault=None),
    Field("Assortment", "assortment", StringType(), fault=None),
    Field("CompetitionDistance", "competition_distance", DoubleType()),
    Field("CompetitionOpenSinceMonth", "competition_since_month", IntegerType()),
    Field("CompetitionOpenSinceYear", "competition_since_year", IntegerType()),
    Field("Promo2", "promo2", IntegerType()),
    Field("Promo2SinceWeek", "promo2_since_week", IntegerType(), fault=None),
    Field("Promo2SinceYear", "promo2_since_year", IntegerType(), fault=None),
    Field("PromoInterval", "promo_interval", StringType(), fault=None),
)

SALES_COLUMNS = [field.name for field in SALES_FIELDS]
STORE_COLUMNS = [field.name for field in STORE_FIELDS]
STORE_ATTRIBUTES = [field.name for field in STORE_FIELDS if not field.key]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DELIVERY_SCHEMA = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampNTZType(),
    csv_text=StringType(),
)

TABLE_SCHEMAS = {
    "store_days": _build_schema(
        report_id=LongType(),
        **{field.name: field.data_type for field in SALES_FIELDS},
        received_at=TimestampNTZType(),
    ),
    "store_master": _build_schema(
        **{field.name: field.data_type for field in STORE_FIELDS}
    ),
    "planned_days": _build_schema(
        plan_id=LongType(),
        store_id=LongType(),
        plan_date=DateType(),
        is_open=IntegerType(),
        promo=IntegerType(),
        state_holiday=StringType(),
        school_holiday=IntegerType(),
        approved_at=TimestampNTZType(),
    ),
    "forecast_log": _build_schema(
        store_id=LongType(),
        target_date=DateType(),
        model_name=StringType(),
        predicted=DoubleType(),
        issued_at=TimestampNTZType(),
    ),
    "sales_files": _DELIVERY_SCHEMA,
    "store_files": _DELIVERY_SCHEMA,
}
