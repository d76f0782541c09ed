"""Tests for Python worker memory usage while parsing a batch. All documents are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.types import ArrayType

from crawlsift.formats.pdf import _DRAWING_SCHEMA, parse_pdf
from crawlsift.operators.reading_order import extract_texts_in_reading_order
from crawlsift.schemas import FILE_SCHEMA, STRING
from crawlsift.workers import streaming_value_udf, value_udf
from tests.builders import pdf, pdf_page_content
from tests.support import evaluate_column_function, create_df, collect_rows


def test_peak_python_memory_does_not_scale_with_batch_size():
    def measure_peak_bytes(batch_size: int) -> int:
        pages = (
            pdf_page_content(*((40, 12 * line, f"{i} {line}") for line in range(10)))
            for i in range(batch_size)
        )
        files = pa.array(map(pdf, pages))
        tracemalloc.start()
        try:
            assert len(value_udf(parse_pdf, _DRAWING_SCHEMA).func(files)) == batch_size
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 2 * measure_peak_bytes(200) > measure_peak_bytes(1000)


def test_reading_order_extraction_uses_bounded_arrow_memory(spark, monkeypatch):
    def report_arrow_memory(payload: bytes) -> tuple:
        return [[("Tj", [None], [str(pa.total_allocated_bytes())])]], " " * (1 << 20)

    monkeypatch.setattr("crawlsift.formats.pdf.parse_pdf", report_arrow_memory)
    rows = [
        {"file_path": str(i), "content": (b"%%PDF-1.4 %d" % i).ljust(1 << 18)}
        for i in range(60)
    ]
    texts_df = extract_texts_in_reading_order(
        create_df(spark, rows, FILE_SCHEMA).coalesce(1)
    ).select("text")
    allocated_bytes = [int(text) for (text,) in collect_rows(texts_df)]
    assert (
        len(allocated_bytes) == 60
        and max(allocated_bytes) - min(allocated_bytes) < 25 << 20
    )


@pytest.mark.parametrize("udf", [value_udf, streaming_value_udf])
def test_udf_preserves_row_alignment_across_slices_nulls_and_duplicates(spark, udf):
    texts = [
        None if i % 7 == 0 else f"text {i % 90}".ljust(i % 3 * 30_000)
        for i in range(400)
    ]
    texts += ["", None]
    split_words = udf(lambda text: text.split(), ArrayType(STRING))
    assert evaluate_column_function(spark, split_words, texts) == [
        None if text is None else text.split() for text in texts
    ]
