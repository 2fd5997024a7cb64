"""Small test corpora. All words, texts and defects are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.session import create_small_df

# For each synthetic language: its stop words and the syllables used to generate all other words.
LANGUAGES = {
    "aa": ("the of and to in a is", "th er on an re he in ed nd ha at en es st ing ly"),
    "bb": ("der die und ein zu ist", "sch ein ung keit ge be ver ü ö ch tz pf lich au"),
    "cc": ("и в не на что с", "ов ст но ен то ра ко ни ли ый ая при щи"),
}

# Edge-case inputs that commonly break text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "x",
    "12 + 34",
    "İstanbul ΣΟΦΟΣ straße ǅ K ſ",
    "é ́ a b c\u0085d\x1fe\x00f﻿",
    "漢字かな交じり文 🎬👩‍👩‍👧 𝒳",
    "it's  they'LL\r\n\r\n  <|endoftext|> 'd ",
]


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate a random text of `num_words` words in the given synthetic language."""
    rng, (stop_words, syllables) = random.Random(seed), map(str.split, LANGUAGES[lang])

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    words = [
        generate_word() + rng.choice([""] * 14 + [",", "."]) for _ in range(num_words)
    ]
    return " ".join(words).capitalize()


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(
            len(words) < 2, 1
        )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id`, `text` and `lang` (default 'aa')."""
    padded_rows = [(*row, "aa")[:3] for row in rows]
    return create_small_df(
        spark, padded_rows, "doc_id long, text string, lang string"
    ).repartition(3)


CLASHING_COLUMNS = """
    key _key cuts row fields wanted stays secrets place winner address vector rank salt
    size content count hash a.b
""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal column names."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_kept(df: DataFrame) -> None:
    """Assert that each column from `with_clashing_columns` appears once, with unchanged values."""
    rows = df.toArrow().select(CLASHING_COLUMNS).to_pylist()
    assert rows and all(
        row == dict(zip(CLASHING_COLUMNS, CLASHING_COLUMNS)) for row in rows
    )
