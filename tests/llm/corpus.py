"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, make_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"]


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic words mixed with a few stop words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "to", "in"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new synthetic words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = "".join(rng.choices(_SYLLABLES, k=5))
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (4, "One"),
    (5, generate_text(120, 5)),
    (5, generate_text(120, 5)),
    (5, generate_text(70, 6)),
    (6, generate_text(120, 5)),
    (None, generate_text(90, 7)),
    (None, None),
    (
        7,
        "ÉTÉ İstanbul ΟΔΟΣ 価格 \N{GRINNING FACE}\N{NO-BREAK SPACE} x\N{EM SPACE}\n\nسعر, it's\x1f <|endoftext|> ok.",
    ),
    (8, "\n".join(generate_text(400, seed) for seed in range(100, 200))),
    (9, "a" * 20_000),
    (-(2**63), "same line\nsame line\r\nsame line\n\n\n### $$$ " + "go on and " * 40),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(id, text)`` or ``(id, text, source)`` tuples."""
    full_rows = [
        (id_, text, None, *(source or [None]), text and len(text) or None)
        for id_, text, *source in rows
    ]
    return make_df(spark, DOCUMENTS, full_rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one that needs quoting."""
    names = "count fields finding hits key key_range length node piece row row_key document a.b".split()
    return df.withColumns({name: lit(name) for name in names})


def sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    arrow_table = pq.read_table(
        f"{data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))
