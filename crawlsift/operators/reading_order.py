"""PDF text extraction in reading order.

A PDF can draw lines or single words in any order, often across columns. Each text fragment becomes a row with its
position, and window functions over each page detect lines, columns and paragraphs. Text is assumed to run left to
right. Lengths are in ems (multiples of the font size).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift import media
from crawlsift.formats.pdf import stream_drawing
from crawlsift.functions.pdf import placed_lines
from crawlsift.functions.text import tidy
from crawlsift.operators.documents import may_match_types
from crawlsift.operators.skew import get_shuffle_partitions
from crawlsift.schemas import ERROR, OK

# Widths are estimated from character counts. Lines are underestimated so that gutters remain detectable, and single
# words are overestimated so that the gaps between them are not mistaken for gutters.
_CHARACTER_IN_LINE = 0.45
_CHARACTER_IN_WORD = 0.55
_BASELINE_TOLERANCE = 0.4
_MIN_GUTTER = 1.5
# A gutter requires text of this width to its left, within `_NEARBY` vertically. Narrower text is a label or table cell.
_MIN_COLUMN_WIDTH, _NEARBY = 8.0, 3
_MIN_INDENT, _MAX_INDENT = 0.8, 3.0
# A page-wide vertical gap of this height ends the columns above it.
_SECTION_GAP = 3.0
# Paragraph break thresholds: a multiple of the page's typical line spacing, or wide spacing after a sentence ends.
_PARAGRAPH_GAP, _WIDE_STEP = 1.4, 2.0
# A line that ends a sentence and fills less than this fraction of its column ends a paragraph.
_FULL_LINE_RATIO = 0.8

_FILE_KEY = ("file_path", "page_count")
_PAGE_KEY = (*_FILE_KEY, "page_no")
_SENTENCE_END = r"""[.!?:\x{2026}]["')\]\x{BB}\x{201D}]*\z"""


def _extract_text_fragments(files_df: DataFrame) -> DataFrame:
    """Return one row per text fragment. A file or page with no fragments keeps one row with null text.

    All later steps reuse the partitioning by file. Rows are small but sorted often, so the partition count is set
    explicitly to prevent size-based coalescing.
    """
    pdfs_df = files_df.filter(may_match_types("content", media.PDF))
    drawings_df = pdfs_df.select(
        "file_path", stream_drawing(F.col("content")).alias("it")
    )
    pages_df = (
        drawings_df.select(
            "file_path",
            F.transform("it.pages", lambda operations: placed_lines(operations)).alias(
                "pages"
            ),
        )
        .repartition(get_shuffle_partitions(files_df.sparkSession), "file_path")
        .withColumn("page_count", F.array_size("pages"))
        .select(*_FILE_KEY, F.posexplode_outer("pages").alias("page_no", "all"))
    )
    non_blank_fragments = F.filter(
        "all", lambda fragment: fragment["text"].rlike(r"[^\s\xA0]")
    )
    return pages_df.select(
        *_PAGE_KEY, F.posexplode_outer(non_blank_fragments).alias("drawn_no", "piece")
    ).select(
        *_PAGE_KEY,
        "drawn_no",
        "piece.x",
        "piece.y",
        "piece.size",
        tidy("piece.text").alias("text"),
    )


def _concat_in_order(order_by: list[str], text: Column, separator: str) -> Column:
    """Concatenate a group's non-null texts in order. Collecting is safe because the whole file already fit in one row."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text.alias("text"))))["text"],
        separator,
    )


def _group_into_lines(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments on the same baseline into lines, splitting at gutters. Each has a `row_no` and spans `x` to `end`."""
    page_window = Window.partitionBy(*_PAGE_KEY)
    vertical_window = page_window.orderBy(F.desc("y"), "x", "drawn_no")
    row_window = page_window.orderBy("row_no", "x", "drawn_no")
    x = F.col("x")
    size = F.col("size")
    text = F.col("text")
    end = x + F.length(text) * size * F.when(
        text.contains(" "), _CHARACTER_IN_LINE
    ).otherwise(_CHARACTER_IN_WORD)
    starts_line = (F.lag("row_no").over(row_window) != F.col("row_no")) | (
        x - F.lag(end).over(row_window) > _MIN_GUTTER * size
    )
    return (
        fragments_df.withColumn(
            "starts_row",
            F.lag("y").over(vertical_window) - F.col("y") > _BASELINE_TOLERANCE * size,
        )
        .withColumn("row_no", F.count_if("starts_row").over(vertical_window))
        .withColumn("starts_line", starts_line)
        .withColumn("line_no", F.count_if("starts_line").over(row_window))
        .groupBy(*_PAGE_KEY, "row_no", "line_no")
        .agg(
            F.min(x).alias("x"),
            F.max(end).alias("end"),
            F.min("y").alias("y"),
            F.max(size).alias("size"),
            F.nullif(_concat_in_order(["x", "drawn_no"], text, " "), F.lit("")).alias(
                "text"
            ),
        )
    )


def _with_column_edges(lines_df: DataFrame) -> DataFrame:
    """Add `edge`, the left edge of a line's starting column (null for the first), and `crosses`, the edges it spans.

    An edge is detected where a line starts with a wide line entirely to its left, on the same or a nearby baseline.
    """
    page_window = Window.partitionBy(*_PAGE_KEY)
    x = F.col("x")
    end = F.col("end")
    size = F.col("size")
    nearby_window = page_window.orderBy("level").rangeBetween(-_NEARBY, _NEARBY)
    min_wide_line_end = F.min(F.when(end - x > _MIN_COLUMN_WIDTH * size, end)).over(
        nearby_window
    )
    # A line start to the right of a gutter is not an edge if it is only indented from another such start.
    previous_start = F.max("start").over(
        page_window.orderBy("x", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    y_bucket = (
        F.try_divide("y", F.percentile_approx(size, 0.5).over(page_window))
        .try_cast("int")
        .cast("long")
    )
    return (
        lines_df.withColumn("level", y_bucket)
        .withColumn("start", F.when(x - min_wide_line_end > _MIN_GUTTER * size, x))
        .withColumn(
            "opened",
            F.when(
                F.coalesce(x - previous_start > _MAX_INDENT * size, F.lit(True)),
                F.col("start"),
            ),
        )
        .withColumn("edges", F.collect_list("opened").over(page_window))
        .select(
            *lines_df.columns,
            F.array_max(
                F.filter("edges", lambda edge: edge <= x + _MAX_INDENT * size)
            ).alias("edge"),
            F.filter(
                "edges", lambda edge: (edge > x + _MAX_INDENT * size) & (edge < end)
            ).alias("crosses"),
        )
    )


def _band_starts(lines: Column) -> Column:
    """Return the numbers of the lines, top to bottom, that follow a gap or conflict with the current band's columns."""

    def merge_line(acc: Column, line: Column) -> Column:
        used_edges = F.array_compact(F.array(line["edge"]))
        has_conflict = F.arrays_overlap(
            acc["used"], line["crosses"]
        ) | F.arrays_overlap(acc["crossed"], used_edges)
        new_band = F.struct(
            F.array_append(acc["starts"], line["line_no"]), used_edges, line["crosses"]
        )
        crossed_edges = F.array_union(acc["crossed"], line["crosses"])
        extended_band = F.struct(
            acc["starts"], F.array_union(acc["used"], used_edges), crossed_edges
        )
        return F.when(
            line["follows_gap"] | has_conflict, new_band.cast(acc_schema)
        ).otherwise(extended_band.cast(acc_schema))

    acc_schema = (
        "struct<starts: array<long>, used: array<double>, crossed: array<double>>"
    )
    return F.aggregate(
        F.sort_array(lines), F.struct(*[F.array()] * 3).cast(acc_schema), merge_line
    )["starts"]


def _with_bands(lines_df: DataFrame) -> DataFrame:
    """Add `band`, identifying a horizontal page region with a single column layout, such as a heading or section."""
    line_window = Window.partitionBy(*_PAGE_KEY).orderBy("line_no")
    spacing = F.lag("y").over(line_window) - F.col("y")
    size = F.least("size", F.lag("size").over(line_window))
    value_columns = [
        name for name in lines_df.columns if name not in (*_PAGE_KEY, "line_no")
    ]
    pages_df = (
        lines_df.withColumn("follows_gap", spacing > _SECTION_GAP * size)
        .groupBy(*_PAGE_KEY)
        .agg(
            F.collect_list(F.struct("line_no", *value_columns, "follows_gap")).alias(
                "lines"
            )
        )
        .withColumn("starts", _band_starts(F.col("lines")))
    )
    band = F.size(F.filter("starts", lambda start: start <= F.col("line_no")))
    return pages_df.select(*_PAGE_KEY, "starts", F.inline("lines")).select(
        *lines_df.columns, band.alias("band")
    )


def _with_paragraphs(lines_df: DataFrame) -> DataFrame:
    """Add each line's reading order position (`place`), its `column_no` within the band and a `starts_paragraph` flag."""
    reading_window = Window.partitionBy(*_FILE_KEY).orderBy(
        "page_no", "band", "edge", "line_no"
    )
    column_window = Window.partitionBy(*_PAGE_KEY, "band", "edge", F.round("size"))
    x = F.col("x")
    end = F.col("end")
    size = F.col("size")

    def previous(column_name: str) -> Column:
        return F.lag(column_name).over(reading_window)

    is_new_page = F.col("page_no") != previous("page_no")
    margin = F.min(x).over(column_window)
    is_below_previous = ~is_new_page & (F.col("row_no") > previous("row_no"))
    metrics_df = lines_df.withColumns(
        {
            "step": F.when(
                is_below_previous, F.try_divide(previous("y") - F.col("y"), size)
            ),
            "is_short": end - margin
            < _FULL_LINE_RATIO * (F.max(end).over(column_window) - margin),
            "is_indented": (x - margin).between(_MIN_INDENT * size, _MAX_INDENT * size),
            "column_no": F.dense_rank().over(
                Window.partitionBy(*_PAGE_KEY, "band").orderBy("edge")
            ),
        }
    )
    spacing = F.col("step")
    typical_spacing = F.percentile_approx("step", 0.25).over(
        Window.partitionBy(*_PAGE_KEY)
    )
    has_break_hint = (
        previous("is_short")
        | F.col("is_indented")
        | (spacing > _WIDE_STEP)
        | is_new_page
    )
    starts_paragraph = (
        (spacing > _PARAGRAPH_GAP * typical_spacing)
        | (F.abs(size - previous("size")) > size / 10)
        | (previous("text").rlike(_SENTENCE_END) & has_break_hint)
        | (previous("text").rlike(r"\A\d+\z") & is_new_page)
    )
    return metrics_df.withColumns(
        {
            "place": F.row_number().over(reading_window),
            "starts_paragraph": starts_paragraph,
        }
    )


def extract_texts_in_reading_order(files_df: DataFrame) -> DataFrame:
    """Return `file_path`, `status`, `page_count`, `column_count` and `text` for each PDF, with one paragraph per line.

    Words hyphenated at a line break are rejoined, and sentences continue across columns and pages. `column_count`
    is the maximum number of side-by-side columns. Corrupt and encrypted files have status 'error' and null values.
    """
    # Null out the page number of blank pages so that they sort first and do not separate consecutive lines.
    fragments_df = _extract_text_fragments(files_df).withColumn(
        "page_no", F.when(F.col("text").isNotNull(), F.col("page_no"))
    )
    lines_df = _with_paragraphs(
        _with_bands(_with_column_edges(_group_into_lines(fragments_df)))
    )
    # Text normalized by `tidy` contains no CR, so CR can temporarily mark line breaks within a paragraph.
    text = _concat_in_order(
        ["place"],
        F.concat(F.when(F.col("starts_paragraph"), "\n").otherwise("\r"), "text"),
        "",
    )
    text = F.regexp_replace(
        text, r"\A[\r\n]|-(?<=\p{L}-)\r(?=\p{Ll})|\r(?<=[\p{L}\p{N}]-\r)", ""
    )
    text = F.replace(text, F.lit("\r"), F.lit(" "))
    column_count = F.max(F.nvl2("text", "column_no", F.lit(0)))
    is_parsed = F.col("page_count").isNotNull()
    return (
        lines_df.groupBy(*_FILE_KEY)
        .agg(
            F.when(is_parsed, column_count).alias("column_count"),
            F.when(is_parsed, text).alias("text"),
        )
        .select(
            "file_path",
            F.when(is_parsed, OK).otherwise(ERROR).alias("status"),
            "page_count",
            "column_count",
            "text",
        )
    )
