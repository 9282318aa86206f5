"""Small synthetic corpora and pure-Python reference implementations of the text operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq

from tests.support import get_data_dir, collect_rows, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Ünï çödé\u00a0text\u2003with\x85other\x1cspaces 😀 日本語",
    "nul\x00inside and a\x00",
    "x" * 30_000,
    "again " * 20_000,
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "count",
    "bucket",
    "words",
    "score",
    "kept",
    "root",
    "n",
    "blob",
    "toxic",
]


def documents(spark, rows):
    """Create a multi-partition ``(doc_id, text)`` DataFrame with the conflicting columns added."""
    docs_df = table(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed, n_words, vocabulary=5_000):
    """Generate a random word sequence that other seeds are very unlikely to reproduce."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def sample(table_name, *columns, scale="sf0.01"):
    """Read the given columns of a sample table as rows."""
    return collect_rows(
        pq.read_table(
            f"{get_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
        )
    )


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, width):
    """Return distinct lowercased word shingles, or the whole sequence if shorter than ``width``."""
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {" ".join(words[start : start + width]) for start in starts}
