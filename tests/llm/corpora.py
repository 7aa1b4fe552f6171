"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = (
    "score size row place lot label kept guess pool node identity text_sha256 copies taken host content verdict count"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    rng: random.Random, num_words: int, syllables: str = "ta ke ri mo nu sa le"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(words[i : i + 9])}.".capitalize() for i in range(0, num_words, 9)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    rows = spark.createDataFrame(list(rows), schema)
    return rows.withColumns(
        {name: F.lit("clash") for name in CLASHING_NAMES if name not in rows.columns}
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering nulls, empty, blank and very long texts, duplicate rows, and an id shared by two texts."""
    rng = random.Random(0)
    duplicate_text = generate_prose(rng, 80)
    long_text = generate_prose(rng, 400_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\v\f"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text),
        (5, generate_prose(rng, 60)),
        (None, duplicate_text),
        (None, generate_prose(rng, 70)),
        (None, None),
        (6, long_text),
        (-7, "É é 😀\x00   İß"),
    ]
