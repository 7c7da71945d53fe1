"""Small test corpora. All words, languages and credentials are synthetic."""

from __future__ import annotations

from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import records
from wayline.execution import create_local_df
from wayline.llm.plans import DOCUMENT_SCHEMA

SYLLABLES = {
    "aa": "ka to mi su ne ra yo hi wa ku".split(),
    "bb": "sch ung keit ber öl tz ach ein pf über".split(),
    "cc": "да но вы при ск ой ть ле му ра".split(),
}
WORDS = {
    lang: [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(syllables, repeat=length)
    ]
    for lang, syllables in SYLLABLES.items()
}


def prose(seed: int, words: int = 120, lang: str = "aa") -> str:
    """Generate ten-word sentences with a Zipf-like word frequency distribution."""
    vocabulary = WORDS[lang]
    sampled_words = Random(seed).choices(
        vocabulary, [1 / (rank + 5) for rank in range(len(vocabulary))], k=words
    )
    return "\n".join(
        " ".join(sampled_words[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    )


# Exceeds the block size, so it also covers oversized texts that are processed individually.
LONG_TEXT = prose(0, 210_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 345 !?",
    "Kato",
    "kato misu",
    "ka " * 300,
    "x" * 5_000,
    "ÜBER\u00a0öl \u2003 ein\x00tz \x1c\x85 😀👩\u200d👩\u200d👧 漢字かな <|endoftext|> it's  \n\n",
]


def documents(
    spark: SparkSession, texts: list[str | None], lang: str = "aa", source: str = "web"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering edge-case and very long texts, nulls in every column, duplicate rows and duplicate IDs."""
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *map(prose, range(1, 9))]
    base_rows = [
        (doc_id, text, "aa", "web", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *base_rows,
        *[(50, prose(50), "aa", "books", 1)] * 3,
        (51, prose(51, lang="bb"), "bb", None, None),
        (51, prose(52, lang="bb"), None, "books", None),
        (None, prose(53), "aa", "web", 0),
        (None, None, None, None, None),
    ]


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return docs.withColumns(dict.fromkeys(names, lit("clash")))


def sort_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by ``doc_id``."""
    return sorted(records(df), key=lambda row: row["doc_id"])
