"""Extraction of text and positioned lines from a PDF page's content stream operations (steps)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from crawlsift.functions.base import column_function
from crawlsift.schemas import STRING, schema_of

_NUMBER = DoubleType()
_NUMBERS = ArrayType(DoubleType())
# An operator and its operands. For text, the arrays are parallel: each index is a string or a position adjustment.
STEP_SCHEMA = schema_of(operator=STRING, numbers=_NUMBERS, strings=ArrayType(STRING))

_MOVES = ("Td", "TD")
_GOES_DOWN = ("T*", "'", '"')
_LINE_START_OPERATORS = ("BT", "Tm", *_MOVES, *_GOES_DOWN)
SHOW_TEXT_OPERATORS = ("Tj", "TJ", "'", '"')
OPERATORS = frozenset(
    [*_LINE_START_OPERATORS, *SHOW_TEXT_OPERATORS, "Tf", "TL", "cm", "q", "Q"]
)

# Position adjustments at or below this threshold, in thousandths of the font size, are treated as a space.
_WORD_GAP = -200
_IDENTITY = [1.0, 0.0, 0.0, 1.0, 0.0, 0.0]

_LINE_SCHEMA = schema_of(x=_NUMBER, y=_NUMBER, size=_NUMBER, text=STRING)
_GRAPHICS_SCHEMA = schema_of(matrix=_NUMBERS, size=_NUMBER, leading=_NUMBER)
# Appending copies the whole array, so completed lines are stored in fixed-size batches.
_BUNDLE_LINES = 256
_DRAWN_LINES_SCHEMA = schema_of(
    bundles=ArrayType(ArrayType(_LINE_SCHEMA)), recent=ArrayType(_LINE_SCHEMA)
)
_STATE_SCHEMA = schema_of(
    graphics=_GRAPHICS_SCHEMA,
    saved=ArrayType(_GRAPHICS_SCHEMA),
    line_matrix=_NUMBERS,
    line=_LINE_SCHEMA,
    drawn=_DRAWN_LINES_SCHEMA,
)


def _starts_line(step: Column) -> Column:
    return step["operator"].isin(*_LINE_START_OPERATORS)


def _extract_step_text(step: Column) -> Column:
    def render_operand(string: Column, adjustment: Column) -> Column:
        return F.coalesce(string, F.when(adjustment <= _WORD_GAP, " "))

    text = F.array_join(
        F.zip_with(step["strings"], step["numbers"], render_operand), ""
    )
    return F.when(F.size(step["strings"]) > 0, text).otherwise("")


@column_function
def page_text(steps: Column) -> Column:
    """Concatenate a page's strings in drawing order, inserting a newline at the start of each line."""
    fragments = F.transform(
        steps,
        lambda step: F.concat(
            F.when(_starts_line(step), "\n").otherwise(""), _extract_step_text(step)
        ),
    )
    return F.array_join(fragments, "")


def _matrix_entries(matrix: Column) -> list[Column]:
    return [F.get(matrix, index) for index in range(6)]


def _multiply_matrices(left: list[Column], right: list[Column]) -> list[Column]:
    (a, b, c, d, e, f), (g, h, i, j, k, m) = left, right
    return [
        a * g + b * i,
        a * h + b * j,
        c * g + d * i,
        c * h + d * j,
        e * g + f * i + k,
        e * h + f * j + m,
    ]


def _update_state(state: Column, step: Column) -> Column:
    """Apply a step to the interpreter state. Its text is added separately by `_append_text`."""
    operator = step["operator"]
    operands = step["numbers"]
    graphics = state["graphics"]
    graphics_stack = state["saved"]
    first_operand = F.get(operands, 0)
    second_operand = F.get(operands, 1)

    def translate_line_matrix(tx: Column | float, ty: Column) -> Column:
        a, b, c, d, e, f = _matrix_entries(state["line_matrix"])
        return F.array(a, b, c, d, tx * a + ty * c + e, tx * b + ty * d + f)

    new_matrix = F.array(
        *_multiply_matrices(
            _matrix_entries(operands), _matrix_entries(graphics["matrix"])
        )
    )
    line = state["line"]
    drawn_lines = state["drawn"]
    batch = state["drawn"]["recent"]
    return F.struct(
        F.when(operator == "Tf", graphics.withField("size", second_operand))
        .when(operator == "TL", graphics.withField("leading", first_operand))
        .when(operator == "TD", graphics.withField("leading", -second_operand))
        .when(
            (operator == "cm") & (F.size(operands) == 6),
            graphics.withField("matrix", new_matrix),
        )
        .when(
            (operator == "Q") & (F.size(graphics_stack) > 0), F.get(graphics_stack, 0)
        )
        .otherwise(graphics)
        .alias("graphics"),
        F.when(operator == "q", F.array_prepend(graphics_stack, graphics))
        .when(operator == "Q", F.slice(graphics_stack, 2, F.size(graphics_stack)))
        .otherwise(graphics_stack)
        .alias("saved"),
        F.when(operator == "BT", F.lit(_IDENTITY))
        .when(operator == "Tm", operands)
        .when(
            operator.isin(*_MOVES), translate_line_matrix(first_operand, second_operand)
        )
        .when(
            operator.isin(*_GOES_DOWN), translate_line_matrix(0.0, -graphics["leading"])
        )
        .otherwise(state["line_matrix"])
        .alias("line_matrix"),
        F.when(~_starts_line(step), line).alias("line"),
        F.when(~_starts_line(step) | line.isNull(), drawn_lines)
        .when(
            F.size(batch) < _BUNDLE_LINES,
            drawn_lines.withField("recent", F.concat(batch, F.array(line))),
        )
        .otherwise(
            F.struct(
                F.concat(drawn_lines["bundles"], F.array(batch)), F.array(line)
            ).cast(_DRAWN_LINES_SCHEMA)
        )
        .alias("drawn"),
    )


def _append_text(state: Column, text: Column) -> Column:
    graphics, line = state["graphics"], state["line"]
    *_, c, d, x, y = _multiply_matrices(
        _matrix_entries(state["line_matrix"]), _matrix_entries(graphics["matrix"])
    )
    new_line = F.struct(x, y, F.abs(graphics["size"]) * F.hypot(c, d), text).cast(
        _LINE_SCHEMA
    )
    extended_line = line.withField("text", F.concat(line["text"], text))
    updated_state = state.withField(
        "line", F.when(line.isNull(), new_line).otherwise(extended_line)
    )
    return F.when(text == "", state).otherwise(updated_state)


@column_function
def placed_lines(steps: Column) -> Column:
    """Return the non-empty lines of `page_text`, each with its origin (`x`, `y`) and font `size` in points."""

    def apply_step(state: Column, step: Column) -> Column:
        return F.aggregate(
            F.array(_extract_step_text(step)),
            _update_state(state, step).cast(_STATE_SCHEMA),
            _append_text,
        )

    def flatten_lines(state: Column) -> Column:
        drawn_lines = state["drawn"]
        return F.array_compact(
            F.concat(
                F.flatten(drawn_lines["bundles"]),
                drawn_lines["recent"],
                F.array(state["line"]),
            )
        )

    identity = F.lit(_IDENTITY)
    empty_array = F.array()
    initial_state = F.struct(
        F.struct(identity, F.lit(1), F.lit(0)),
        empty_array,
        identity,
        F.lit(None),
        F.struct(empty_array, empty_array),
    )
    return F.aggregate(
        steps, initial_state.cast(_STATE_SCHEMA), apply_step, flatten_lines
    )
