"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much of their text.

All rules are per-row Spark expressions, so the filter runs in a single pass without a shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.base import let
from crawlsift.llm.documents import WORD, text_or_empty, with_struct_fields, split_words

LineRule = Callable[[Column], Column]

SYMBOL = r"[#*$%&|<>]"
# Terminal punctuation, optionally followed by closing quotes or brackets. CJK marks need no trailing whitespace.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]{0,3}(?:\s|$)|[。！？]"""
_NOISE = rf"{SYMBOL}|[!?](?=[!?])"
_MAX_NOISE_RATIO = 0.08

_MENU_SEPARATOR = r"\s[|>»›•·/]\s"
_MENU_ITEM_CHARS = 30
# Lines that contain only a link label, a page number or a counter.
_UI_CONTROL = (
    r"(?i)^\W{0,8}(?:home|menu|search|share|print|next|previous|back to top|skip to (?:main )?content|read more"
    r"|click here|(?:sign|log) ?(?:in|up|out)|page \d+(?: of \d+)?|\d+ (?:likes|comments|shares|views))\W{0,8}$"
)

# Phrases from legal notices, cookie banners and placeholders. Long lines are assumed to be prose that mentions them.
_NOTICE = (
    r"all rights reserved|copyright (?:\(c\)|©|\d{4})|© ?\d{4}|licensed under|spdx-license-identifier"
    r"|terms of (?:use|service)|privacy policy|cookie policy|uses? cookies|enable javascript"
    r"|subscribe to our newsletter|lorem ipsum"
)
_MAX_NOTICE_CHARS = 200

_WINDOW_WORDS = 5


def fails_punctuation(line: Column) -> Column:
    """Return whether the line lacks terminal punctuation, or has too many symbols and repeated `!` or `?` marks."""
    return ~line.rlike(_SENTENCE_END) | (
        F.regexp_count(line, F.lit(_NOISE)) > 1 + _MAX_NOISE_RATIO * F.length(line)
    )


def is_navigation(line: Column) -> Column:
    """Return whether the line is a menu or breadcrumb trail of three or more short items, or a UI control label."""
    n_items = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) + 1
    return (
        n_items >= F.greatest(F.lit(3), F.length(line) / _MENU_ITEM_CHARS)
    ) | line.rlike(_UI_CONTROL)


def is_boilerplate(line: Column) -> Column:
    """Return whether the line is a short legal notice, banner or placeholder."""
    return (F.length(line) <= _MAX_NOTICE_CHARS) & F.lower(line).rlike(_NOTICE)


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": fails_punctuation,
}


def clean_lines(
    docs: DataFrame, max_loss: float = 0.3, rules: Mapping[str, LineRule] = LINE_RULES
) -> DataFrame:
    """Filter each document's lines with `rules`, and flag whether enough text remains to keep the document.

    Adds `clean_text` (the lines that pass), `n_<rule>_lines` (each line counts towards the first rule that it fails),
    `lost_share` (the fraction of characters removed, over lines that contain a word) and `kept` (whether `lost_share`
    is at most `max_loss`).

    Blank lines are preserved and excluded from the counts. A null, empty or blank text has a `lost_share` of 1 and is
    not kept. Each row is evaluated independently on its full text, so duplicate rows get identical results and other
    columns have no effect.
    """

    def evaluate_line(line: Column) -> Column:
        failed = F.coalesce(
            *(F.when(rule(line), name) for name, rule in rules.items()),
            F.lit(None).cast("string"),
        )
        has_word = line.rlike(WORD)
        n_chars = F.when(has_word, F.length(line)).otherwise(0)
        return F.struct(
            line.alias("text"),
            n_chars.alias("chars"),
            F.when(has_word, failed).alias("failed"),
        )

    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines, F.lit(0).cast("long"), lambda acc, line: acc + line.chars
        )

    def count_failing(lines: Column, rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.failed == rule)).cast("long")

    def summarize_lines(lines: Column) -> Column:
        loss = F.try_divide(
            count_chars(F.filter(lines, lambda line: line.failed.isNotNull())),
            count_chars(lines),
        )
        return F.struct(
            F.array_join(
                F.filter(lines, lambda line: line.failed.isNull())["text"], "\n"
            ).alias("clean_text"),
            *(count_failing(lines, rule).alias(f"n_{rule}_lines") for rule in rules),
            F.coalesce(loss, F.lit(1.0)).alias("lost_share"),
            F.coalesce(loss <= max_loss, F.lit(False)).alias("kept"),
        )

    return with_struct_fields(
        docs,
        let(
            F.transform(F.split(text_or_empty(), "\n"), evaluate_line), summarize_lines
        ),
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key in O(n log n). The items' natural sort order must follow their key."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by sliding windows (n-grams) that occur more than once.

    Windows are first sorted as integers that pack their hash and position. Only those with equal hashes are compared
    as text.
    """

    def encode_window(last_word: Column, start: Column) -> Column:
        window_hash = F.xxhash64(
            *(F.get(words, start + i) for i in range(_WINDOW_WORDS - 1)), last_word
        )
        return F.shiftleft(window_hash, 32) + start

    def decode_window(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        text = F.array_join(F.slice(words, start + 1, _WINDOW_WORDS), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)

    window_codes = F.transform(
        F.slice(words, _WINDOW_WORDS, F.size(words)), encode_window
    )
    candidates = F.transform(
        _find_duplicates_by_key(window_codes, lambda code: F.shiftright(code, 32)),
        decode_window,
    )
    return let(
        F.sort_array(
            _find_duplicates_by_key(candidates, lambda window: window.text)["start"]
        ),
        count_covered,
    )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add metrics computed over each full text. All are 0 for a null or empty text.

    Adds `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines that contain a word and
    duplicate an earlier line) and `n_repeat_words` (words covered by a five-word window that occurs more than once).
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(docs, let(split_words(text), compute_metrics))


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_loss: float = 0.3,
) -> DataFrame:
    """Apply `add_text_metrics` and `clean_lines`, then check document length and repetition.

    Texts that are too short or too repetitive are flagged `base_failed` and are not `kept`. Null and empty texts count
    as too short. A document exactly at a threshold passes.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    cleaned = clean_lines(add_text_metrics(docs), max_loss)
    return cleaned.withColumns(
        {"base_failed": base_failed, "kept": F.col("kept") & ~base_failed}
    )
