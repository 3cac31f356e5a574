"""Small test corpora. All text is synthetic."""

import random
import re
import string
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from paylake.llm.tokenizing import default_vocabulary

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "text_hash key rank row size kept start end node group count ids words lines spans matches "
    "weight target epoch length license votes a.b"
).split()


def generate_text(n_words, seed):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    vocabulary, cum_weights = _build_vocabulary()
    sampled_words = rng.choices(vocabulary, cum_weights=cum_weights, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(sampled_words, separators)
    ).strip()


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    rng, tokens = random.Random(seed), words(text)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows():
    """Return ``(doc_id, text, source)`` rows that cover edge cases.

    Includes nulls, blanks, duplicates, extreme IDs and a very long text.
    """
    duplicate_row = (7, generate_text(80, "repeated"), "a")
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "b"),
        (4, "one", "b"),
        (5, "Ünï côde \U0001f600 中文　x\x1c y\x00z   end ", None),
        (6, generate_text(40_000, "long"), "b"),
        duplicate_row,
        duplicate_row,
        (8, generate_text(60, "first"), "a"),
        (8, generate_text(70, "second"), "é"),
        (None, generate_text(90, "unnamed"), "a"),
        (None, None, None),
        (-(2**63), generate_text(55, "lowest"), "b"),
        (2**63 - 1, generate_text(65, "highest"), None),
    ]


def create_documents_df(spark, rows, clashing=False):
    """Create a DataFrame from texts, ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else "web" for row in rows], pa.string()
        ),
    }
    if clashing:
        columns |= {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def read_document_rows(spark, data_dir):
    """Read a data folder's documents as ``(doc_id, text, source)`` tuples."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return [tuple(row) for row in docs.select("doc_id", "text", "source").collect()]


def token_ids(text, eos_id):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def unpacked(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@cache
def tokenizer():
    return Tokenizer.from_file(default_vocabulary())


@cache
def _build_vocabulary():
    rng = random.Random(0)
    lengths = [
        rng.randint(2, 3) if rank < 30 else rng.randint(4, 9) for rank in range(8000)
    ]
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths]
    return vocabulary, list(
        accumulate(1 / (rank + 3) for rank in range(len(vocabulary)))
    )
