"""Small synthetic text corpora with duplicates and edge-case rows."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "salt",
    "count",
    "start",
    "kept",
    "slot",
    "score",
    "row",
    "host",
    "n_words",
    "digest",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tré", "vo", "ß", "an", "zu", "ó", "ri")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` random words, split into sentences and lines."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [". ", ". ", "! ", ", ", ".\n"]
    tokens = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(token + rng.choice(separators) for token in tokens).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def make_edge_case_texts() -> dict[int, str | None]:
    """Return texts by id, including exact and near duplicates, shared passages and edge cases."""
    passage = generate_text(900, 70)
    texts = [generate_text(seed, 30 + 9 * seed) for seed in range(14)]
    texts += [texts[9], texts[9], texts[10].upper(), texts[11].replace(" ", " \t")]
    texts += [replace_random_words(texts[12], seed, 1 + seed % 6) for seed in range(24)]
    texts += [
        f"{generate_text(seed, 40)}\n{passage}\n{generate_text(seed + 50, 25)}"
        for seed in range(100, 104)
    ]
    texts += [
        f"{passage}\n{passage}",
        "spam " * 300,
        "a" * 450,
        "ab" * 170,
        "\0" * 130,
        "é" * 99,
    ]
    texts += [
        None,
        None,
        "",
        " \n\t ",
        "one",
        "One",
        "one two three",
        "x y \U0001f600 ...",
    ]
    texts += [
        generate_text(7000, 6000) + "\n" + texts[13],
        "a line\n\na line\n \n \nA line\r\n#*$%&|<>",
    ]
    ids = random.Random(0).sample(range(-40, 400), len(texts) - 1)
    return dict(zip([*ids, 2**62], texts))


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
    sources: Mapping[int, str | None] | None = None,
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(
                [(sources or {}).get(doc_id) for doc_id, _ in rows], pa.string()
            ),
            "n_chars": pa.nulls(len(rows), pa.int64()),
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def add_edge_case_rows(docs: DataFrame) -> DataFrame:
    """Add rows and columns that must not affect any operator's result.

    These are duplicate rows, rows with an existing id but null text, rows with a null id, and
    columns with conflicting names.
    """
    subset = docs.where("doc_id % 3 = 0")
    augmented = (
        docs.union(subset)
        .union(subset.withColumn("text", lit(None).cast("string")))
        .union(subset.withColumn("doc_id", lit(None).cast("long")))
    )
    return augmented.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    ).coalesce(3)


def collect_by_doc_id(result: DataFrame) -> dict[int, dict]:
    rows = result.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}
