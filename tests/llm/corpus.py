"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from leasemill.llm.tables import DOCUMENT_SCHEMA
from tests.helpers import data_dir, table

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "_key",
    "_GROUP",
    "_rate",
    "_spans",
    "_verdict",
    "unit",
    "count",
    "size",
    "start",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words. Texts with different seeds overlap only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéghilmnorstuß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices("vwxyz", k=7))
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str], first_id: int = 0, lang: str = "en", source: str = "web"
) -> list[tuple]:
    """Build one document row per text."""
    return [
        (first_id + i, text, lang, source, len(text)) for i, text in enumerate(texts)
    ]


EDGE_CASE_ROWS = [
    (9001, None, None, None, None),
    (9002, "", "en", "web", 0),
    (9003, " \t\n\x0b\f\r", "en", None, 6),
    (9004, "one", None, "web", None),
    (9005, "ONE", "en", "web", 3),
    (9006, "Ünï côde 😀 é \x00\x1c 中文\r\nİ", "en", "web", 1),
    (9007, generate_text(9007, 30_000), "en", "web", 1),
    (9008, "a" * 20_000, "en", "web", 20_000),
    *[(9009, generate_text(9009, 60), "en", "web", 1)] * 2,
    (9010, generate_text(9010, 60), None, None, None),
    (9010, generate_text(9011, 60), "en", "web", 1),
    (None, generate_text(9012, 60), "en", "web", 1),
    (None, generate_text(9009, 60), "en", "web", 1),
    (None, None, None, None, None),
    (-(2**63), generate_text(9013, 60), "en", "web", 1),
    (2**63 - 1, generate_text(9013, 60), "en", "web", 1),
]


def load_sample_rows() -> list[tuple]:
    """Load the document rows from the smallest sample dataset."""
    records = pq.read_table(
        f"{data_dir('sf0.001')}/documents.parquet", columns=DOCUMENT_SCHEMA.names
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with the ``CLASHING_COLUMNS`` added."""
    return (
        table(spark, DOCUMENT_SCHEMA, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine")))
    )


def write_documents(folder, rows: Sequence[tuple]) -> str:
    """Write ``rows`` as the documents table in ``folder`` and return the folder path."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(DOCUMENT_SCHEMA)),
        f"{folder}/documents.parquet",
    )
    return str(folder)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct ``n``-word shingles, or a single shingle of all words if there are fewer than ``n``."""
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_components(
    texts: Sequence[str | None], threshold: str
) -> list[set[int]]:
    """Return, for each text, the indices of all texts in its connected component by Jaccard similarity."""
    shingles = list(map(shingle_set, texts))
    components = [{i} for i in range(len(texts))]
    min_jaccard = Fraction(threshold)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and b not in components[a]
            and overlap >= min_jaccard * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components


def component_ids(rows: Sequence[tuple], threshold: str) -> list[int | None]:
    """Return the smallest id in each document's connected component."""
    components = brute_force_components([row[1] for row in rows], threshold)
    return [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in components
    ]
