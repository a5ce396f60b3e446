"""Schemas for every dataset in the lake, including VARCHAR length limits."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

CATEGORY_WIDTH = 100


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def replace_varchar_with_string(schema: StructType) -> StructType:
    """Replace VARCHAR(n) with STRING. Spark accepts VARCHAR in DDL but not in reader schemas."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if isinstance(field.dataType, VarcharType)
                else field
            )
            for field in schema
        ]
    )


# One record of the daily loan extract, after type casting.
LOAN_EXTRACT = build_schema(
    loan_id=LongType(),
    customerid=LongType(),
    loan_category=VarcharType(CATEGORY_WIDTH),
    branch=StringType(),
    amount=DecimalType(14, 2),
    opened_on=DateType(),
    term_months=IntegerType(),
    interest_rate=DecimalType(5, 2),
    remarks=StringType(),
)

# One row per open loan and run date. Every date is a full snapshot, not a delta.
LOAN_SNAPSHOTS = build_schema(
    loan_id=LongType(),
    customerid=LongType(),
    loan_category=VarcharType(CATEGORY_WIDTH),
    branch=StringType(),
    amount=DecimalType(14, 2),
    opened_on=DateType(),
    insert_date=DateType(),
)

# One row per loan insert, update or delete, with the new values (last known values for deletes).
CHANGE_FEED = build_schema(
    insert_date=DateType(),
    loan_id=LongType(),
    change_kind=StringType(),
    loan_category=StringType(),
    amount=DecimalType(14, 2),
    customerid=LongType(),
)

# The serving table: the number of loans per category and run date.
LOAN_TRACKER = build_schema(
    loan_category=VarcharType(CATEGORY_WIDTH),
    count=LongType(),
    insert_date=VarcharType(12),
)

# One line of a source text file. Line 1 is the header.
FILE_LINES = build_schema(
    file_id=LongType(),
    line_no=LongType(),
    insert_date=DateType(),
    uploaded_at=TimestampNTZType(),
    line_text=StringType(),
)

# The fields of a purchase file, in positional order.
PURCHASE_FIELDS = build_schema(
    invoiceno=VarcharType(10),
    stockcode=VarcharType(20),
    detail=VarcharType(1000),
    quantity=IntegerType(),
    invoicedate=TimestampNTZType(),
    unitprice=DecimalType(8, 3),
    customerid=LongType(),
    country=VarcharType(20),
)

# One invoice line, with its ingestion date.
PURCHASES = StructType([*PURCHASE_FIELDS, StructField("insert_date", DateType())])

# One classified review. The customer ID and run date arrive as strings.
REVIEWS = build_schema(
    cid=VarcharType(100),
    positive_review=BooleanType(),
    insert_date=VarcharType(12),
)

# The behavior metric: spend and reviews per customer and run date.
BEHAVIOR_METRIC = build_schema(
    customerid=LongType(),
    amount_spent=DecimalType(18, 5),
    review_score=IntegerType(),
    review_count=IntegerType(),
    insert_date=DateType(),
)
