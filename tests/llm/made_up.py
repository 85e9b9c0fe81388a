"""Synthetic texts and tables for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka lo mi ren tus ed an the ing or".split(),
    "bb": "zü sch pf keit ung ach ßer ö gew icht".split(),
    "cc": "ción ña que llo rro ue í jas do bra".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12 345 !!!",
    "  padded text \x0b with\x1codd   spaces ",
    "İSTANBUL ΟΔΟΣ é ́x ﬁ Ａ 👩‍👩‍👧 漢字かな",
    "<s> </s> <|endoftext|> a<|startoftext|>b ▁ ▁▁x \x00",
    "same " * 3000,
    "z" * 9000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score length count fingerprint text_hash is_first label id found sha1 size section part vector"
    " segment start piece ids stratum lot n_tokens"
).split()


def prose(seed, words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{seed} {lang}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def junk(seed, words: int, lang: str = "aa") -> str:
    return prose(seed, words, lang).upper().replace(" ", "!!$ ")


def make_edge_case_documents() -> list[tuple]:
    """Return rows with edge-case texts, an exact duplicate, an id with two texts and a null id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=1000))
    duplicate = (2000, prose("twice", 60))
    return [
        *rows,
        duplicate,
        duplicate,
        (2000, prose("namesake", 60)),
        (None, prose("unnamed", 60)),
    ]


def frame(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    arrow_schema = spark.createDataFrame([], schema).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    for name in sorted(set(CONFLICTING_COLUMNS) - set(arrow_schema.names)):
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def write_tables(folder, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically, for comparing results that contain nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)
