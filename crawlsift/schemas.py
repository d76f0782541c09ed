"""Input table schemas and extraction status values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of the `status` column.
OK = "ok"
UNSUPPORTED = "unsupported"
ERROR = "error"
MALFORMED = "malformed"
STATUSES = (OK, UNSUPPORTED, ERROR, MALFORMED)

# The archive file name and byte offset identify a record; rows with the same key are duplicates.
RECORD_KEY = ("file_name", "file_offset")

STRING = StringType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RECORD_SCHEMA = schema_of(
    file_name=STRING,
    file_offset=LONG,
    record_id=STRING,
    warc_type=STRING,
    target_uri=STRING,
    warc_date=STRING,
    record_content_type=STRING,
    headers=ArrayType(schema_of(name=STRING, value=STRING)),
    http_status=INT,
    http_content_type=STRING,
    http_location=STRING,
    payload=BYTES,
)
FILE_SCHEMA = schema_of(
    file_path=STRING, modified_at=TIME, file_size=LONG, content=BYTES
)
FILE_CHANGE_SCHEMA = schema_of(
    change_id=LONG, file_path=STRING, changed_at=TIME, is_deleted=BOOLEAN, content=BYTES
)
STORED_TEXT_SCHEMA = schema_of(
    id=STRING, content_type=STRING, content=STRING, stored_at=TIME
)
PUT_SCHEMA = schema_of(
    put_seq=LONG,
    id=STRING,
    column_family=STRING,
    qualifier=STRING,
    cell_value=STRING,
    put_at=TIME,
)
GET_SCHEMA = schema_of(request_id=LONG, id=STRING, requested_at=TIME)
LABEL_SCHEMA = schema_of(
    label_id=LONG,
    file_name=STRING,
    file_offset=LONG,
    format_label=STRING,
    charset_label=STRING,
)
PAGE_SCHEMA = schema_of(page_id=LONG, url=STRING, html=STRING)


def optional_column(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Return the named column, or a typed null if the source does not provide it."""
    return F.col(name) if name in df.columns else F.lit(None).cast(data_type)


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ValueError if an expected column is missing from `df` or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("The input does not fit its schema: " + "; ".join(mismatches))
