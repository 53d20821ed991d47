"""Synthetic data and helpers for the corpus tests."""

import random
from pathlib import Path

import duckdb

from tests.support import collect_multiset, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "sto",
    "vu",
    "ple",
    "dor",
    "an",
    "é",
    "tion",
    "is",
)
STOP_WORDS = ("the", "of", "and", "to", "in", "a")


def prose(seed, words=200):
    """Generate deterministic sentences of pseudo-words and stop words."""
    rng, sentences = random.Random(seed), []

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(STOP_WORDS)
        return "".join(rng.sample(SYLLABLES, rng.randint(1, 3)))

    while words > 0:
        length = min(words, rng.randint(4, 16))
        sentence = [generate_word() for _ in range(length)]
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words -= length
    return "".join(sentences).strip()


def junk(seed, words=200):
    """Generate low-quality text by corrupting prose in one of four ways, selected by ``seed``."""
    tokens = prose(seed, words).split()
    corrupted_variants = (
        [f"{word}###" for word in tokens],
        [f"{word.upper()}!!" for word in tokens],
        [word for word in tokens[:10] for _ in range(words // 10)],
        [f"{word} |" for word in tokens if len(word) > 3],
    )
    return " ".join(corrupted_variants[seed % 4])


EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "Two Words",
    "nul\x00byte and\u00a0no-break\u2003spaces\x1c\x85",
    "İSTANBUL \u212a ẞ É",
    "😀 𝔘𝔫𝔦 中文没有空格 e\u0301 \ufffd",
    "▁ marks ▁▁and   runs  ",
    "a" * 5000,
    prose(1, 60_000),
)


def documents(spark, texts, sources=("web",)):
    """Create a ``documents`` DataFrame with sequential IDs from 0 and sources assigned round-robin."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_agrees_with_sql(df, data_dir, query):
    """Assert that ``df`` matches a DuckDB query over the corpus tables in ``data_dir``, on the query's columns."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            if (path := Path(data_dir) / f"{table}.parquet").exists():
                connection.sql(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        expected = connection.sql(query)
        columns = expected.columns
        rows = expected.fetchall()
    assert rows and sorted(
        collect_multiset(df, *columns).elements(), key=repr
    ) == sorted(rows, key=repr)
