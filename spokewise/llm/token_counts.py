"""Token counts of whole texts under a SentencePiece model.

Tokens never leave the Python worker, only their number does. Texts are encoded
in batches of about equal bytes; a long text is cut before a single space that
follows another character, where no token can cross.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.texts import Texts, per_text, read_table

TOKEN_LIMIT = 4096
MODEL_FILE = "piece_bpe_32k.model"
#: Characters from which a text is cut, and the size of its parts.
PART_CHARS = 1 << 16


def model_path(name: str = MODEL_FILE) -> str:
    """A vocabulary file in the folder that `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, parsed once in each Python process."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, which tasks get from the driver."""
    with open(path or model_path(), "rb") as file:
        return file.read()


def parts(text: str, size: int = PART_CHARS) -> list[str]:
    """A text cut where encoding the parts alone gives the tokens of the whole.

    The model writes a space as the start of the token after it and puts one
    before each text, so a part may begin after a space that it thereby gets
    back. The space must follow a character that isn't one, and not end the text.
    """
    out, start = [], 0
    cut = re.compile(r"(?<=[^ ▁]) (?=.)", re.DOTALL)
    while len(text) - start > size and (m := cut.search(text, start + size)):
        out.append(text[start:m.start()])
        start = m.end()
    return [*out, text[start:]]


def count_tokens(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """`n_bytes`, `n_tokens` and `over_limit` for each row of `docs`; null text counts as empty."""
    def measure(texts: Texts) -> dict[str, np.ndarray]:
        encoder = load_model(model)
        pieces = [parts(texts.text(r)) for r in range(len(texts))]
        lengths = np.array([len(ids) for ids in encoder.encode([p for x in pieces for p in x], num_threads=1)], np.int64)
        ends = np.cumsum([len(x) for x in pieces])
        sums = np.concatenate([[0], np.cumsum(lengths)])
        n = np.diff(sums[np.concatenate([[0], ends])])
        return {"n_bytes": np.diff(texts.offsets), "n_tokens": n, "over_limit": n > limit}

    return per_text(docs, measure, "n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(read_table(spark, root, "documents"), read_model())
