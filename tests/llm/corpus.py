"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "\n\n  lead and trail \n",
    "nul\0byte and no\u00a0break\u2028space\x1cgroup\x85next",
    "😀 漢字 e\u0301 İSTANBUL ΟΔΟΣ ß \ufeff",
    "12345 !!! $$$ <b>#1</b>",
]
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at the ing tion wh sh".split(),
    "de": "en er ch ein sch ung keit ü ö ä ß pf tz ver ge".split(),
    "fr": "é è ou ment eau aux eux oi que elle ç ier tre".split(),
}


def generate_words(count: int, seed: object, lang: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(word_count: int, seed: object, lang: str = "en") -> str:
    return " ".join(generate_words(word_count, seed, lang))


def apply_random_edits(text: str, edit_count: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_texts_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", list(rows))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: F.lit("given") for name in (*names, "odd.`name")})
