"""Building small corpora. Every text here, with its personal data and credentials, is made up for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.shops import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = {
    "en": "th er on an re he in ed nd st".split(),
    "fr": "eau ou é ai que ment oi è eux ç".split(),
}

_FILES_PER_TABLE = 3


def prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate text from random pseudo-words, with occasional full stops."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame from ``texts``. IDs start at 0 unless overridden in ``columns``."""
    rows = [
        {"doc_id": i, "text": text} | {k: v[i] for k, v in columns.items()}
        for i, text in enumerate(texts)
    ]
    return make_df(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns, some duplicated, whose names collide with the operators' output and intermediate columns."""
    names = """
        _salt _slice component_id contaminated copies count data document_key draw end fingerprint fit keep_id kept key
        lang_pred licenses n_hit n_words overlap personal_data recipe repeat row score SCORE secrets shard size spans
        start taken target words words odd.name
    """
    return df.select("*", *(F.lit("extra").alias(name) for name in names.split()))


def write_corpus(data_dir: Path, **tables: list) -> str:
    """Write the tables to ``data_dir``. Each is split across several files so that no task sees all of its rows."""
    for name, ddl in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(_FILES_PER_TABLE):
            rows = tables.get(name, [])[part::_FILES_PER_TABLE]
            pq.write_table(
                make_arrow_table(rows, ddl),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


_EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        " ",
        " \t\r\n",
        "\x0b\x0c",
        "\N{NO-BREAK SPACE}",
        "\x1c\x85",
        "\0",
        "12 34",
        "one",
        "One  two",
    ),
    *(
        "one two",
        " one two",
        "one\ttwo ",
        "ÉCOLE École école",
        "\U00020bb7 \U00020bb7\U00020bb7",
        "...",
        "!a?",
    ),
    *(
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "de" * 100 + "d",
        "fg" * 101,
        "é" * 150 + " tail",
        "head " + "é" * 100,
    ),
    "\U00020bb7 a@b.example_d@e.example a@b@c.example x@y @z.example trailing@dot.example. ä.b@c-d.example",
    "192.0.2.1.5.6.7.8 256.1.1.1.1 0000000001.2.3.4 1.2.3 1..2.3.4 ٣.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 4222222222222, 41111111111111110000",
    "+1 (202) 555-0100. +12345678 +123456789 +1234567890123456 ++44 20 7946 0000) +4222222222222",
    '\U00020bb7 PassWord = \'hunter2!\' token=token: abcdefg "api_key":"a.b-c_d" secret:short ſecret=abcdefgh',
    f"AKIA{'Z' * 15} AKIA{'Z' * 16} AKIAAKIA{'9' * 12} {'0f' * 11}0 {'0f' * 12} TOKEN={'ab12' * 7} apiKey=abcdefgh",
    "CC BY cc-by cc cc by by. GNU General\nPublic   License; ALL RIGHTS RESERVED! all rights reservedé acc by cc_by",
    "cc",
    "cc by",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Build edge cases: unusual texts, exact and near duplicates, shared and benchmark passages, a long text, source skew."""
    rng = random.Random(seed)
    items = [prose(rng, num_words) for num_words in (40, 14, 13, 12, 8, 7, 5)]
    items += [
        items[0],
        f"{items[0][:150]} {prose(rng, 9)}",
        "solitary",
        "two Words",
        "la " * 30,
        "",
        None,
        "?!",
    ]
    passage = prose(rng, 60)
    original = prose(rng, 900)
    texts = [
        *_EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(1, 200)) for _ in range(30)),
        f"{prose(rng, 40_000)} {passage}",
    ]
    texts += [
        f"{prose(rng, rng.randrange(40))} {passage[rng.randrange(150) :]} {prose(rng, 30)}"
        for _ in range(20)
    ]
    texts += [original] * 5 + [original.replace(" ", "  \n", 3), original.upper()]
    texts += [
        original.replace(word, "changed", 1)
        for word in rng.sample(original.split(), 12)
    ]
    texts += [
        f"{prose(rng, 20)} {item.upper().replace(' ', ', ')} {prose(rng, 20)}"
        for item in items
        if item
    ]
    texts += [
        " ".join(items[0].split()[3 : 3 + num_words]) for num_words in (12, 13, 14)
    ] + ["la " * 100, "solitary"]
    texts += [f"{items[2]} {'filler ' * num_words}" for num_words in (247, 248)]
    sources = ["hot"] * 5 + ["a", "B", "", "～", "\U00020bb7", None]
    doc_ids = rng.sample(range(-50, 500), len(texts))
    return {
        "documents": [
            (doc_id, text, "en", rng.choice(sources), len(text or ""))
            for doc_id, text in zip(doc_ids, texts)
        ],
        "benchmark": list(enumerate(items, 2)),
    }
