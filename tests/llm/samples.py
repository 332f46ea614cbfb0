"""Small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ing ly wh sh".split(),
    "de": "en er ch sch ein ung ie ge be ver lich heit keit pf tz ü ö ä ß".split(),
    "fr": "é è ou ai le re eau eux ment que oi elle ier aux ç ê tre".split(),
    "ru": "ст но то на ен ов ни ра во ко ол ли пр ро ая ый ще".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row document lines cleaned removed removed_lines ticket size copies last weight target col text_id root keeper "
    "has_keeper predicted score lang_pred blob path findings host keys match rule verdict id vector cells digest "
    "licence words wording measured n_words kept piece length ids offset count"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


LONG_TEXT = "\n".join(generate_text(line, 300) for line in range(200))
# Nulls in every column, blank and very long texts, unusual characters, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\v\f", "en", None),
    (4, "12345 !!! ###", "en", "b"),
    (5, LONG_TEXT, "en", "b"),
    (6, generate_text(6), "en", "b"),
    (6, generate_text(6), "en", "b"),
    (7, generate_text("first", lang="de"), "de", "c"),
    (7, generate_text("second", lang="de"), "de", "c"),
    (None, generate_text("unnamed", lang="fr"), "fr", None),
    (
        -9,
        "İß e\u0301 \u0301 ΟΔΟΣ 漢字 😀\u00a0x\u2028y\x00z\x1c <|endoftext|> it's",
        None,
        "",
    ),
    (2**62, "x" * 20_000, "en", "a"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of id and text, with optional language and source."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]]
    )


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
