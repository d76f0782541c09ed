"""Classifiers for properties that magic bytes cannot identify: the format of plain text and the charset of any text.

Each payload is represented by the set of tokens it contains, and a naive Bayes model is trained on manual labels.
Using sets instead of counts prevents one huge, mislabelled page from dominating. Training sums integers, so the
model is independent of partitioning, and its size is determined by the number of labels and hashed features.
"""

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import media, storage
from crawlsift.functions.base import column_function
from crawlsift.functions.html import html_to_text
from crawlsift.functions.mime import sniff_type
from crawlsift.functions.text import (
    CHARSETS,
    LATIN1,
    UTF8,
    declared_charset,
    decode_as,
    decode_utf8,
)
from crawlsift.operators.records import DROP, validate_records
from crawlsift.operators.sieves import prefilter_for_parsing
from crawlsift.operators.skew import keep_last
from crawlsift.schemas import RECORD_KEY, STRING

_NUM_FEATURES = 1 << 13
# Records whose offset is a multiple of this value are held out from training to evaluate accuracy.
_HOLD_OUT_EVERY = 5

_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"
)


@column_function
def format_tokens(payload: Column) -> Column:
    """Extract the distinct punctuation and whitespace sequences between words, which distinguish text formats."""
    return F.array_distinct(
        F.regexp_extract_all(
            payload.cast("string"), F.lit(r"[\x00-/:-@\[-`{-~]{1,3}"), 0
        )
    )


@column_function
def charset_tokens(payload: Column) -> Column:
    """Extract the distinct non-ASCII bytes, each tagged as isolated (like accents) or in a run (like Cyrillic letters).

    UTF-8 sequences produce the token 'utf-8' instead. Most payloads are entirely valid UTF-8 and skip the regex scan.
    """

    def match_to_tokens(match: Column) -> Column:
        return (
            F.when(match.startswith(" "), F.array(match, F.lit("alone")))
            .when(F.length(match) == 1, F.array(match, F.lit("in a run")))
            .otherwise(F.lit([UTF8]))
        )

    high_bytes = F.regexp_replace(F.decode(payload, LATIN1), r"[\x00-\x7F]++", " ")
    matches = F.array_distinct(
        F.regexp_extract_all(high_bytes, F.lit(f"{_UTF8_SEQUENCE}| [^ ](?= )|[^ ]"), 0)
    )
    tokens = F.flatten(F.transform(matches, match_to_tokens))
    return F.when(F.is_valid_utf8(payload.cast("string")), F.lit([UTF8])).otherwise(
        tokens
    )


def fit_classifier(training_df: DataFrame) -> PipelineModel | None:
    """Fit a model mapping `tokens` to `predicted` on all rows, with `label` as the target. Return None for empty input."""
    labels = sorted(
        row.label for row in training_df.select("label").distinct().collect()
    )
    if not labels:
        return None
    indexed_df = training_df.withColumn(
        "label_no", F.array_position(F.lit(labels), F.col("label")) - 1
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES),
        NaiveBayes(
            labelCol="label_no", smoothing=0.01, probabilityCol="", rawPredictionCol=""
        ),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    return Pipeline(stages=stages).fit(indexed_df)


def _is_held_out() -> Column:
    return F.col("file_offset") % _HOLD_OUT_EVERY == 0


def _get_latest_labels(labels_df: DataFrame, label_column: str) -> DataFrame:
    non_null_df = labels_df.select(
        *RECORD_KEY, "label_id", F.col(label_column).alias("label")
    ).filter("label is not null")
    return keep_last(non_null_df, RECORD_KEY, ["label_id"]).drop("label_id")


def _fit_predictor(
    payloads_df: DataFrame,
    labels_df: DataFrame,
    label_column: str,
    tokenize: Callable[[str], Column],
) -> Callable[[DataFrame], DataFrame]:
    """Train on labelled payloads outside the holdout set and return a function that adds a `predicted` column."""
    train_labels_df = labels_df.filter(
        ~_is_held_out() & F.col(label_column).isNotNull()
    )
    tokens_df = prefilter_for_parsing(payloads_df, train_labels_df, RECORD_KEY).select(
        *RECORD_KEY, tokenize("payload").alias("tokens")
    )
    training_df = tokens_df.dropDuplicates(list(RECORD_KEY)).join(
        _get_latest_labels(train_labels_df, label_column), list(RECORD_KEY)
    )
    model = fit_classifier(storage.materialize(training_df, "examples"))

    def predict(df: DataFrame) -> DataFrame:
        if model is None:
            return df.withColumn("predicted", F.lit(None).cast(STRING))
        # Guard against nulls: Spark may evaluate a downstream filter on the prediction before the null-payload filter.
        tokens = F.coalesce(tokenize("payload"), F.array())
        return model.transform(df.withColumn("tokens", tokens)).select(
            *df.columns, "predicted"
        )

    return predict


def _fit_and_predict(
    payloads_df: DataFrame,
    labels_df: DataFrame,
    label_column: str,
    tokenize: Callable[[str], Column],
) -> DataFrame:
    """Return each distinct record in `payloads_df` with its latest `label`, `held_out` flag and `predicted` label."""
    predict = _fit_predictor(payloads_df, labels_df, label_column, tokenize)
    return (
        predict(payloads_df)
        .select(*RECORD_KEY, "predicted")
        .distinct()
        .join(_get_latest_labels(labels_df, label_column), list(RECORD_KEY), "left")
        .select(*RECORD_KEY, "label", _is_held_out().alias("held_out"), "predicted")
    )


def learn_formats(records_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Classify plain text records into the `format_label` classes, such as robots files, scripts and JSON."""
    plain_text_df = validate_records(records_df, DROP).filter(
        sniff_type("payload") == media.PLAIN
    )
    return _fit_and_predict(
        plain_text_df.select(*RECORD_KEY, "payload"),
        labels_df,
        "format_label",
        format_tokens,
    )


def _filter_non_ascii_texts(records_df: DataFrame) -> DataFrame:
    # A non-ASCII byte decoded as Latin-1 takes two bytes in Spark's UTF-8 strings.
    has_high_byte = F.octet_length(F.decode("payload", LATIN1)) > F.length("payload")
    return records_df.filter(
        sniff_type("payload").isin(media.HTML, media.PLAIN) & has_high_byte
    )


def learn_charsets(records_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Predict `charset_label` for every HTML or plain text record that contains non-ASCII bytes."""
    texts_df = _filter_non_ascii_texts(records_df).select(*RECORD_KEY, "payload")
    return _fit_and_predict(texts_df, labels_df, "charset_label", charset_tokens)


def recode_legacy_texts(records_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Recover the text of distinct HTML and plain text records that extraction garbles because they are not UTF-8.

    Declared charsets are often missing or wrong, so `charset` is the predicted one, falling back to the declared one
    only if there are no training labels. `garbled_chars` and `lost_chars` count U+FFFD before and after recoding.
    """
    texts_df = _filter_non_ascii_texts(validate_records(records_df, DROP))
    supported_labels_df = labels_df.filter(F.col("charset_label").isin(*CHARSETS))
    predict = _fit_predictor(
        texts_df, supported_labels_df, "charset_label", charset_tokens
    )
    replacement_char = F.lit("\N{REPLACEMENT CHARACTER}")
    return (
        predict(texts_df.filter(~F.is_valid_utf8(F.col("payload").cast("string"))))
        .withColumn(
            "declared_charset",
            declared_charset("payload", "http_content_type")["charset"],
        )
        .withColumn("charset", F.coalesce("predicted", "declared_charset"))
        .withColumn("decoded", decode_as("payload", "charset"))
        .select(
            *RECORD_KEY,
            "id",
            "declared_charset",
            "charset",
            F.regexp_count(decode_utf8("payload"), replacement_char).alias(
                "garbled_chars"
            ),
            F.regexp_count("decoded", replacement_char).alias("lost_chars"),
            F.coalesce(
                F.when(sniff_type("payload") == media.HTML, html_to_text("decoded")),
                "decoded",
            ).alias("text"),
        )
        .distinct()
    )
