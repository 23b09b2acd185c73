"""Synthetic test documents and reference word tokenizers."""

import random
import re
import string

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CLASHING_NAMES = "key doc row hash kept score words first length hit node group count stays pool ids tie label".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def generate_text(seed, n_words):
    """Generate text from random pseudowords of two or three syllables."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    records = [
        (doc_id, text, None, "made-up", text and len(text) or None)
        for doc_id, text in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60)),
    (2, generate_text(1, 60)),
    (2, generate_text(1, 60)),
    (3, generate_text(1, 60).upper()),
    (4, apply_random_edits(generate_text(1, 60), 4, 1)),
    (5, None),
    (6, ""),
    (7, " \t\r\n"),
    (8, "one"),
    (9, "ONE\n"),
    (10, "É é İ ß K\u00a0x \u2003 \U0001f600 e\u0301 \x00 \x1f\x85 end"),
    (11, generate_text(11, 30)),
    (11, generate_text(12, 30)),
    (None, generate_text(11, 30)),
    (None, "only a row without an id says this"),
    (None, None),
    (-(2**63), "it's <|endoftext|> here,  twice\n\n\nover.  "),
    (2**63 - 1, generate_text(13, 40_000)),
    (12, "z" * 3000),
]
