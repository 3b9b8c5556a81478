"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "count digest fingerprint key kept label length license number offset row score spans words "
    "_salt"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in ol ux".split()


def generate_text(seed, words=80):
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(random_words)


def make_documents(spark, rows):
    """Build a DataFrame from (doc_id, text) tuples, or from texts numbered from 0.

    Adds ``COLLIDING_COLUMNS`` to expose column name collisions.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in COLLIDING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns))


def sample_rows(root, table, *columns):
    arrow_table = pq.read_table(f"{root}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
