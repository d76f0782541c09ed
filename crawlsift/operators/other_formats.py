"""Text extraction for formats that the main pipeline skips or does not decode: binary Excel, MIME email and UTF-16."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import media
from crawlsift.formats.compound import detect_compound_type
from crawlsift.formats.excel import read_workbook
from crawlsift.functions.base import column_function
from crawlsift.functions.cells import workbook_text
from crawlsift.functions.mail import is_mail
from crawlsift.functions.mime import sniff_type
from crawlsift.functions.text import UTF16_BOMS, decode_utf16
from crawlsift.operators.mail import message_text
from crawlsift.schemas import ERROR, OK

UTF16_TEXT = f"{media.PLAIN}; charset=utf-16"


@column_function
def _detect_format(payload: Column) -> Column:
    is_little_endian, is_big_endian = (
        F.startswith(payload, F.lit(bom)) for bom in UTF16_BOMS
    )
    return (
        F.when(is_little_endian | is_big_endian, UTF16_TEXT)
        .when(is_mail(payload), media.MAIL)
        .when(sniff_type(payload) == media.COMPOUND, media.COMPOUND)
    )


def extract_other_format_texts(files_df: DataFrame) -> DataFrame:
    """Return `file_path`, `content_type`, `status` and `text` for each XLS workbook, email and UTF-16 text file.

    An email's text is its subject and decoded body. Encrypted or corrupt files have status 'error' and
    null text.
    """
    compound_payload = F.when(F.col("format") == media.COMPOUND, F.col("content"))
    content_type = F.col("content_type")
    text = (
        F.when(content_type == UTF16_TEXT, decode_utf16("content"))
        .when(content_type == media.MAIL, message_text("content"))
        .otherwise(workbook_text("workbook"))
    )
    parsed_columns = {
        "content_type": F.coalesce(detect_compound_type(compound_payload), "format"),
        "workbook": read_workbook(compound_payload),
    }
    return (
        files_df.select(
            "file_path", "content", _detect_format("content").alias("format")
        )
        .filter(F.col("format").isNotNull())
        .withColumns(parsed_columns)
        .filter(content_type.isin(media.XLS, media.MAIL, UTF16_TEXT))
        .withColumn("text", text)
        .select(
            "file_path",
            "content_type",
            F.nvl2("text", F.lit(OK), F.lit(ERROR)).alias("status"),
            "text",
        )
    )
