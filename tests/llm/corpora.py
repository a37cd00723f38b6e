"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "id variant data row digest content size start end anchor line lines dropped spans score "
    "place winner tokens node first matches draw copies target weight count pos ids label"
).split()

DOCUMENT_TYPES = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


def table(rows: Iterable[Sequence], types: dict[str, pa.DataType]) -> pa.Table:
    """Build an Arrow table from positional rows, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding all ``CONFLICTING_COLUMNS``."""
    arrow_table = table(rows, DOCUMENT_TYPES)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([f"own {name}"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def random_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, some of them capitalised or accented."""
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(f"{'wWé'[word_id % 3]}{word_id}" for word_id in word_ids)


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word replacements, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) or 1)
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(2)).split()
    return " ".join(words)


def make_edge_case_rows(seed: int, n_words: int) -> list[Row]:
    """Generate exact, near and substring duplicates of about ``n_words`` words, plus edge cases."""
    rng = Random(seed)
    originals = [
        random_text(rng, rng.randint(n_words // 2, 2 * n_words)) for _ in range(12)
    ]
    texts = [*originals, *originals[:3], *[originals[3]] * 8]
    texts += [
        apply_random_edits(rng, rng.choice(originals), rng.randint(1, 6))
        for _ in range(40)
    ]
    texts += [
        f"{random_text(rng, n)} {originals[4]}\t\n{random_text(rng, 20 - n)}"
        for n in range(20)
    ]
    texts += [random_text(rng, n_words, vocabulary=2) for _ in range(10)]
    texts += [
        "la " * n_words,
        "la " * (n_words + 3),
        "ab cd " * n_words,
        "x" * 5 * n_words,
    ]
    texts += [
        2 * (random_text(rng, n_words) + " "),
        originals[5].upper(),
        "🔥\xa0é\0 " * n_words,
    ]
    texts += [None, None, "", " \t\r\n\v\f", "one", "ONE", "one two"]
    rows: list[Row] = list(zip(rng.sample(range(-50, 950), len(texts)), texts))
    duplicate_text = random_text(rng, n_words)
    near_duplicate_text = random_text(rng, n_words)
    rows += [(1000, duplicate_text), (1000, duplicate_text), (1000, originals[6])]
    rows += [(1001, near_duplicate_text), (1001, f"x {near_duplicate_text}")]
    max_id_text = random_text(rng, n_words)
    rows += [(2**63 - 1, max_id_text), (None, max_id_text)]
    return [
        *rows,
        (None, originals[7]),
        (None, random_text(rng, n_words)),
        (None, None),
    ]


def to_utf8(text: str | None) -> bytes:
    """Encode text as UTF-8, treating null as empty."""
    return (text or "").encode()


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def find_marked_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the maximal runs of true values as half-open (start, end) intervals."""
    boundaries = [
        pos
        for pos, pair in enumerate(zip([False, *mask], [*mask, False]))
        if sum(pair) == 1
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def write_tables(
    folder: Path, rows: Iterable = (), labels: Iterable = (), items: Iterable = ()
) -> str:
    """Write documents, labels and benchmark items as Parquet tables in ``folder``."""
    folder.mkdir(exist_ok=True)
    tables = {
        "documents": table(rows, DOCUMENT_TYPES),
        "labels": table(labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        "benchmark": table(items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
