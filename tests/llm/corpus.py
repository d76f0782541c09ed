"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Intermediate and output column names used by the operators.
CLASHING_NAMES = (
    "row row_id row_hash start end offset words bytes size count name group shard slot score kept n_words spans "
    "removed_spans fingerprint epoch position lang_pred speaker toxic label predicted ids lot piece a.b"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly wh".split(),
    "de": "sch ein ung lich keit ver ge be ach pf tz ü ö ß en".split(),
    "ru": "на ст ов ен ко ра ли то ни пр ый ая ще жи по".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (index % 12 == 11 or index == num_words - 1)
        for index, word in enumerate(words)
    )


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples, where lang and source are optional."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and exact duplicates."""
    duplicate_row = (901, generate_text("twice", 120), "en", "a")
    return [
        (900, None, None, None),
        duplicate_row,
        duplicate_row,
        (901, generate_text("same id", 90), "en", "b"),
        (902, "", "en", "a"),
        (903, " \t\r\n\x0b\x0c ", None, "b"),
        (None, generate_text("no id", 80), "en", None),
        (None, generate_text("no id either", 70, "de"), "de", "a"),
        (-5, "ÀB c D 😀 \x00 Tail", None, "a"),
        (904, generate_text("long", 120_000), "en", "b"),
    ]
