"""Small corpora. All their texts are made up for the tests."""

import random
import string
from collections import Counter

import pyarrow.parquet as pq

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0\0\0",
    "naïve 𝒳 ☃ 東京 İΣ é",
    "line\r\nbreaks\n\n",
]


def random_text(seed, n_words):
    """Generate a text of random words. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    words = (
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def replace_words(text, indices, prefix="other"):
    """Replace the words at the given indices with numbered placeholders."""
    return " ".join(
        f"{prefix}{i}" if i in indices else word
        for i, word in enumerate(text.split(" "))
    )


def make_docs(spark, rows):
    """Create a documents DataFrame from (id, text) pairs, or from texts assigned IDs from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_df(spark, "doc_id bigint, text string", rows)


def collect_column_by_id(df, column):
    """Collect one column into a list, ordered by ``doc_id``."""
    return [
        row[column]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def to_multiset(rows):
    return Counter(map(tuple, rows))


def read_sample_texts(data_dir):
    """Return the sample documents' texts, keyed and ordered by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))
