"""Word-based language identification with backoff to shorter character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known n-grams. The predicted language is the one with the highest sum of word scores.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.llm.arrays import iter_chunk_slices, expand_ranges, mix64
from crawlsift.llm.batches import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    release_memory,
    create_literal_df,
)
from crawlsift.llm.characters import Words, iter_word_chunks
from crawlsift.llm.documents import with_struct_fields
from crawlsift.llm.groups import collect_groups

UNDETERMINED = "und"
# A label column with more distinct values than this is assumed not to contain languages, and is rejected.
MAX_LANGUAGES = 10_000

# Feature orders in backoff sequence: whole words first, then n-grams of decreasing length.
_WORD = 0
_ORDERS = (_WORD, 5, 4, 3, 2, 1)
# Smoothing: a feature unseen in a language is treated as this many times rarer than the model's rarest feature.
_UNSEEN_FEATURE_PENALTY = 4
_SAMPLING_BUCKETS = 1 << 40


def _is_word_char(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _extract_features(
    words: Words, order: int, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent word id and the hash of each feature of the given order in the distinct words `word_ids`."""
    parent_ids, hashes = (
        (word_ids, words.names[word_ids])
        if order == _WORD
        else words.ngrams(order, word_ids)
    )
    return parent_ids, mix64(hashes, order).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model, stored as parallel arrays sorted by the hashes in `features`.

    For each entry, `speakers` holds an index into `languages`, and `gains` holds the log-likelihood ratio relative to
    an unseen feature.
    """

    languages: tuple[str, ...]
    features: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def _evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word id, model entry index and weight of each term in the word scores."""
        unscored_ids = np.arange(len(words.names))
        terms = []
        for order in _ORDERS:
            parent_ids, hashes = _extract_features(words, order, unscored_ids)
            codes, distinct = pd.factorize(hashes)
            start, end = (
                np.searchsorted(self.features, distinct, side)[codes]
                for side in ("left", "right")
            )
            match_counts = np.bincount(
                parent_ids[end > start], minlength=len(words.names)
            )
            word_ids = np.repeat(parent_ids, end - start)
            terms.append(
                (
                    word_ids,
                    expand_ranges(start, end - start),
                    1 / match_counts[word_ids],
                )
            )
            unscored_ids = unscored_ids[match_counts[unscored_ids] == 0]
        return tuple(map(np.concatenate, zip(*terms)))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence for each text."""
        scores = np.zeros((len(texts), len(self.languages)))
        word_counts = np.zeros(len(texts))
        scored_counts = np.zeros(len(texts))
        for words in iter_word_chunks(texts, _is_word_char):
            word_ids, entries, weights = self._evidence(words)
            lang_ids = self.speakers[entries]
            term_scores = self.gains[entries] * weights
            for lang_id in np.flatnonzero(np.bincount(lang_ids)):
                lang_mask = lang_ids == lang_id
                word_scores = np.bincount(
                    word_ids[lang_mask], term_scores[lang_mask], len(words.names)
                )
                scores[:, lang_id] += np.bincount(
                    words.texts, word_scores[words.kinds], len(texts)
                )
            is_scored = np.bincount(word_ids, minlength=len(words.names)) > 0
            word_counts += np.bincount(words.texts, minlength=len(texts))
            scored_counts += np.bincount(
                words.texts, is_scored[words.kinds], len(texts)
            )

        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        # Words in a text are not independent, so divide the margins by the square root of the scored word count.
        margins = (scores - scores.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(scored_counts, 1)
        )[:, None]
        confidence = (
            scored_counts / np.maximum(word_counts, 1) / np.exp(margins).sum(axis=1)
        )
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return np.where(word_counts > 0, predictions, UNDETERMINED), confidence


def _count_features(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for lang_id in pc.unique(batch["speaker"]):
            for words in iter_word_chunks(
                batch["text"].filter(pc.equal(batch["speaker"], lang_id)), _is_word_char
            ):
                word_counts = np.bincount(words.kinds)
                for order in _ORDERS:
                    parent_ids, hashes = _extract_features(
                        words, order, np.arange(len(word_counts))
                    )
                    codes, distinct = pd.factorize(hashes)
                    counts = np.bincount(codes, word_counts[parent_ids]).astype(
                        np.int64
                    )
                    yield [
                        np.full(len(distinct), lang_id.as_py()),
                        np.full(len(distinct), order),
                        distinct,
                        counts,
                    ]


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 10_000, max_entries: int = 8_000_000
) -> LanguageModel:
    """Train a model from the word and n-gram counts of each `lang`.

    Rows with a null text, or with a null or `und` label, are ignored. A language with more than `rows_per_language`
    rows is downsampled to about that many, using a hash of the text. Rare features are pruned with a relative
    frequency threshold that limits the model to `max_entries` entries of 16 bytes each.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("lang", "text").where(
        (F.col("lang") != UNDETERMINED) & F.col("text").isNotNull()
    )
    row_counts = collect_groups(labelled, "lang", F.count("*"), MAX_LANGUAGES)
    rates = [
        (lang, lang_id, rows_per_language / count)
        for lang_id, (lang, count) in enumerate(row_counts.items())
    ]
    sample = (
        labelled.join(
            F.broadcast(
                create_literal_df(spark, rates, "lang string, speaker int, rate double")
            ),
            "lang",
        )
        .where(
            F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_BUCKETS))
            < F.col("rate") * _SAMPLING_BUCKETS
        )
        .select("speaker", "text")
    )
    partial_counts = map_batches(
        sample, _count_features, "speaker int, order int, feature long, count long"
    )
    counts = partial_counts.groupBy("speaker", "order", "feature").agg(
        F.sum("count").alias("count")
    )
    with storage.temporary_folder(spark, "language-model") as work_dir:
        counts = storage.materialize(counts, "counts", work_dir)
        totals = counts.groupBy("speaker", "order").agg(F.sum("count").alias("total"))
        entries = (
            counts.join(F.broadcast(totals), ["speaker", "order"])
            .select(
                "feature",
                "speaker",
                (F.col("count") / F.col("total")).alias("frequency"),
            )
            .where(F.col("frequency") >= len(row_counts) * len(_ORDERS) / max_entries)
            .toArrow()
            .sort_by([("feature", "ascending"), ("speaker", "ascending")])
        )
    features, lang_ids, frequencies = (column.to_numpy() for column in entries.columns)
    log_ratios = np.log(
        frequencies * _UNSEEN_FEATURE_PENALTY / frequencies.min(initial=1)
    )
    return LanguageModel(
        tuple(row_counts), features, lang_ids, log_ratios.astype(np.float32)
    )


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, using only the full text. Single pass, no shuffle.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model has no languages.
    The score decreases with the fraction of words in scripts that the model has never seen. Ties go to the first
    language in code point order. Duplicate rows get identical results.
    """

    def predict_languages(texts: pa.Array) -> pa.Array:
        release_memory()
        sizes = pc.binary_length(texts).to_numpy() + len(model.languages)
        languages, scores = zip(
            *(
                model.predict(texts[chunk])
                for chunk in iter_chunk_slices(sizes, CHUNK_BYTES)
            )
        )
        columns = [
            pa.array(np.concatenate(languages), pa.string()),
            pa.array(np.concatenate(scores)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    text = F.when(has_letter(F.col("text")), F.col("text")).otherwise("")
    return with_struct_fields(
        docs, F.arrow_udf(predict_languages, "lang_pred string, score double")(text)
    )
