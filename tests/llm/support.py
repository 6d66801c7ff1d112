"""Synthetic text and the edge-case rows that every operator must handle."""

import os
import random
import re
import string
from pathlib import Path

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for their intermediate and result columns.
CLASHING_NAMES = (
    "row id text_hash host line number words tokens leaf shape counts removed size digest first "
    "key rate copies label start evidence items marked rank_0 _key Score KEPT "
    "ids Decoded term part rank count block"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, num_words: int, words_per_line: int | None = None) -> str:
    """Generate sentences of random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    tokens = []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        ends_line = words_per_line and position % words_per_line == 0
        tokens.append(
            word + ("." if position % 9 == 0 else "") + ("\n" if ends_line else " ")
        )
    return "".join(tokens).rstrip()


def make_edge_case_documents() -> list[tuple]:
    """Return null, empty, blank and very long texts, null IDs/sources, and duplicate rows/IDs."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \n\t ", None),
        (4, generate_prose(4, 150_000, 12), "a"),
        (5, "x" * 300_000, "b"),
        (6, generate_prose(6, 40), "b"),
        (6, generate_prose(6, 40), "b"),
        (6, generate_prose(7, 40), None),
        (None, generate_prose(8, 40), "b"),
        (None, None, None),
    ]


def plain_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize text into words, lowercasing only ASCII letters."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Return the path to a public tokenizer vocabulary file in `TOKENIZER_DIR`."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
