"""Cell record decoding and text extraction for binary Excel 97-2003 workbooks (see [MS-XLS])."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.base import column_function, let

# Cell record types. Each record starts with row, column and format indexes of two bytes each.
LABEL, FORMULA = 0x0204, 0x0006
_SHARED_LABEL = 0x00FD
_NUMBER = 0x0203
_PACKED = 0x027E
_PACKED_RUN = 0x00BD
_BOOLEAN = 0x0205
CELL_RECORDS = (LABEL, FORMULA, _SHARED_LABEL, _NUMBER, _PACKED, _PACKED_RUN, _BOOLEAN)


def _read_integer(data: Column, offset: Column | int, size: int) -> Column:
    """Read a little-endian integer, signed only if `size` is 8 bytes. Return null past the end of the data."""
    big_endian_bytes = (
        F.substr(data, F.lit(index + 1) + offset, F.lit(1))
        for index in reversed(range(size))
    )
    return F.conv(F.hex(F.concat(*big_endian_bytes)), 16, -10).cast("long")


def _bits_to_double(bits: Column) -> Column:
    exponent = F.shiftright(bits, 52).bitwiseAND(0x7FF)
    fraction = bits.bitwiseAND(2**52 - 1)
    magnitude = (fraction + F.when(exponent > 0, 2**52).otherwise(0)) * F.pow(
        2, F.greatest(exponent, F.lit(1)) - 1075
    )
    return magnitude * F.when(bits < 0, -1).otherwise(1)


def _decode_rk_number(packed: Column) -> Column:
    """Decode an RK number.

    The upper 30 bits hold an integer or the high bits of a double. If bit 0 is set, the value is divided by 100.
    """
    high_bits = F.shiftleft(F.shiftright(packed, 2), 34)
    number = F.when(packed.bitwiseAND(2) > 0, F.shiftright(high_bits, 34)).otherwise(
        _bits_to_double(high_bits)
    )
    return number / F.when(packed.bitwiseAND(1) > 0, 100).otherwise(1)


def _format_number(number: Column) -> Column:
    formatted = F.regexp_replace(
        F.format_string("%.15g", number), r"(?:(\.\d*[1-9])|\.)0*(?=e|$)", "$1"
    )
    return F.when(number.isNotNull(), formatted)


def _cells(record: Column, shared_strings: Column) -> Column:
    """Parse a record into an array of (row, column, value) structs. Only MulRk records hold multiple cells."""
    record_type, data = record["kind"], record["data"]

    def read_boolean(offset: int) -> Column:
        return F.when(_read_integer(data, offset, 1) > 0, "TRUE").otherwise("FALSE")

    def parse_cell(index: Column) -> Column:
        is_double = (record_type == _NUMBER) | (
            (record_type == FORMULA) & (_read_integer(data, 12, 2) != 0xFFFF)
        )
        value = (
            F.when(record_type == LABEL, record["text"])
            .when(
                record_type == _SHARED_LABEL,
                F.get(shared_strings, _read_integer(data, 6, 4).try_cast("int")),
            )
            .when(
                is_double,
                let(let(_read_integer(data, 6, 8), _bits_to_double), _format_number),
            )
            .when(
                record_type.isin(_PACKED, _PACKED_RUN),
                let(
                    let(_read_integer(data, 6 + 6 * index, 4), _decode_rk_number),
                    _format_number,
                ),
            )
            .when(
                (record_type == _BOOLEAN) & (_read_integer(data, 7, 1) == 0),
                read_boolean(6),
            )
            .when(
                (record_type == FORMULA) & (_read_integer(data, 6, 1) == 1),
                read_boolean(8),
            )
        )
        row = _read_integer(data, 0, 2)
        column = _read_integer(data, 2, 2) + index
        return F.struct(row.alias("row"), column.alias("column"), value.alias("value"))

    cell_count = F.when(
        record_type == _PACKED_RUN,
        F.greatest(F.floor(F.length(data) / 6).cast("int") - 1, F.lit(1)),
    ).otherwise(1)
    return F.transform(F.sequence(F.lit(0), cell_count - 1), parse_cell)


@column_function
def workbook_text(workbook: Column) -> Column:
    """Format a workbook like XLSX text: each sheet name, then a line of tab-separated raw values per non-empty row."""

    def format_rows(cells: Column) -> Column:
        def prepend_delimiter(cell: Column, index: Column) -> Column:
            return F.concat(
                F.when(cell["row"] == F.get(cells, index - 1)["row"], "\t").otherwise(
                    "\n"
                ),
                cell["value"],
            )

        return F.array_join(F.transform(cells, prepend_delimiter), "")

    def format_sheet(sheet: Column) -> Column:
        cells = F.flatten(
            F.transform(
                sheet["records"], lambda record: _cells(record, workbook["shared"])
            )
        )
        return F.concat(
            sheet["name"],
            let(
                F.sort_array(F.filter(cells, lambda cell: cell["value"] != "")),
                format_rows,
            ),
        )

    return F.array_join(F.transform(workbook["sheets"], format_sheet), "\n")
