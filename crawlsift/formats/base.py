"""The result schema and helpers shared by all format readers."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crawlsift.schemas import STRING, schema_of
from crawlsift.workers import value_udf

# `parts` holds the raw text of each page, slide or sheet, or of the document body. On failure it is null, and
# `message` and `cause` describe the error. Only readers that inspect a container set `content_type`.
PARSED_SCHEMA = schema_of(
    content_type=STRING, parts=ArrayType(STRING), message=STRING, cause=STRING
)


class Reader(NamedTuple):
    """A reader for one format. `open` applies a Python UDF to a payload column.

    Its result either matches `PARSED_SCHEMA` or is converted to it by `finish`, an expression on payload and result.
    """

    open: Callable[[Column], Column]
    finish: Callable[[Column, Column], Column] | None = None


class DamagedDocument(ValueError):
    """Raised when a payload does not conform to its file format."""


def try_call(func: Callable, *args) -> tuple[object, str | None]:
    """Call `func` and return `(result, None)` on success or `(None, cause)` on failure.

    Parsers can raise almost any exception on corrupt files, and none of these should fail the job. `MemoryError` does
    not indicate a corrupt file, so it is re-raised to fail the task.
    """
    try:
        return func(*args), None
    except MemoryError:
        raise
    except Exception as error:
        return (
            None,
            f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
        )


def parsed(format_name: str, read_parts: Callable[..., Iterable[str]], source) -> dict:
    """Return a `PARSED_SCHEMA` value with the text parts of `source`, or the error details if parsing fails."""
    parts, cause = try_call(lambda: list(read_parts(source)))
    return (
        {"message": f"cannot read the {format_name}", "cause": cause}
        if cause
        else {"parts": parts}
    )


def build_parsed_column(format_name: str, parts: Column, cause: Column) -> Column:
    """Build the column expression equivalent of `parsed`. `parts` is evaluated only when `cause` is null."""
    message = F.when(cause.isNotNull(), f"cannot read the {format_name}")
    return F.struct(F.lit(None), F.when(cause.isNull(), parts), message, cause).cast(
        PARSED_SCHEMA
    )


def make_reader(
    format_name: str, read_parts: Callable[[bytes], Iterable[str]]
) -> Reader:
    """Create a `Reader` from a function that yields a payload's text parts. Its exceptions become error rows."""

    def parse(payload: bytes) -> dict:
        return parsed(format_name, read_parts, payload)

    return Reader(value_udf(parse, PARSED_SCHEMA))
