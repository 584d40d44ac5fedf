"""Small synthetic text corpora for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally, added to the input to test for name collisions.
CONFLICTING_COLUMNS = (
    "row document content start node point place serial cell run count spans scan overlap language repeats rest stays "
    "n_tokens token_ids decoded shard slot size score body order position"
).split()


def random_text(seed, n_words, syllables="ka lo mi ne su ra té vo"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


# Null and duplicate IDs, duplicate rows, texts without words, and one very long text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (903, "?! ... --"),
    (904, "Één 漢字 😀 \x00 zero"),
    (None, random_text("no id", 90)),
    (None, None),
    (905, random_text("first of one id", 90)),
    (905, random_text("second of one id", 90)),
    (906, random_text("repeated row", 90)),
    (906, random_text("repeated row", 90)),
    (-907, random_text("long", 400_000)),
]


def words_of(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def write_corpus(folder, rows, benchmark_items=()):
    """Write (id, text[, language]) rows to the `documents` table and (id, text) pairs to the `benchmark` table."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row), source="test", n_chars=len(row[1] or ""))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    (folder / "documents.parquet").mkdir()
    for part in range(3):
        part_table = table.take(pa.array(range(part, len(table), 3), pa.int64()))
        pq.write_table(
            part_table, folder / "documents.parquet" / f"part-{part}.parquet"
        )
    benchmark = pa.Table.from_pylist(
        [dict(zip(BENCHMARK_SCHEMA.names, item)) for item in benchmark_items],
        BENCHMARK_SCHEMA,
    )
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)


def read_pairs(folder, table="documents"):
    """Return the (id, text) pair of every row in a table."""
    ids, texts = pq.read_table(f"{folder}/{table}.parquet").columns[:2]
    return list(zip(ids.to_pylist(), texts.to_pylist()))
