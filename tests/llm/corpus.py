"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from modelyard.sources.small import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = "ka lo mi ne ru sa te vo wi zu an el or üb èr".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    " Leading and trailing  ",
    "It's they're we'll I'D 'tis don't'",
    "tabs\tand\n\nbreaks \n mixed\r\n\r\nin    word   x 　　y \x85 z \x1c\x1f w",
    "naïve İstanbul ΟΔΟΣ Straße é ́ 日本語のテキスト 한국어 🙂🙂 👩‍💻",
    "nul\x00byte \x00\x01 ctl\x01 ctl",
    "3.14159 1,000,000 ٣٤٥ ½ x86_64",
    "a<|endoftext|>b   <|endoftext|> <|endoftext|><|endoftext|>\n\n<|endoftext| <|startoftext|>",
    "#$% <b>&amp;</b> ||| *** ==== ....... -----------------------------------------------------------------------",
    "a" * 3_001,
    "ab" * 700 + " " * 99 + "\n" * 7,
]
# Names that operators use for their output and temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "key row id count first end anchor anchors token score size rate weight copy copies kept n_words fingerprint root "
    "line document ids start _key_0 _found_0 _record_0_0 _rates_0 _repeat_0 _document_0"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return documents covering nulls in every column, a very long text, a duplicate row and a duplicate id."""
    rows = [
        (doc_id, text, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 900)
    ]
    duplicate_row = (950, prose("repeated", 80), "a")
    null_id_rows = [(None, prose("no id", 70), "b"), (None, None, None)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (950, prose("same id", 60), "b"),
        *null_id_rows,
        (-7, prose("long", 60_000), "a"),
    ]


def documents(spark, rows):
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'{name}' as `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]]
    )


def write_documents(folder, rows) -> str:
    ids, texts, sources = zip(*rows) if rows else ([], [], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    pq.write_table(pa.table(columns), Path(folder, "documents.parquet"))
    return str(folder)


def collect_multiset(df, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))
