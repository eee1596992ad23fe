"""Exact token counts at every prefix of a text, from one pass over its words.

Pieces of the vocabulary never reach across the start of a space, so the count
at a prefix is the sum over the words before it plus the count of the cut word.
Counts for the prefixes of a word are found once and kept, which answers how
much of a text fits a budget without encoding it again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_WORD = re.compile(" *[^ ]+| +")


class PrefixCounter:
    """Token counts of texts and of all their prefixes under one piece vocabulary."""

    KEPT_WORDS, LONGEST_KEPT = 1_000_000, 64

    def __init__(self, model: bytes):
        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self._encoder.id_to_piece(i) for i in range(self._encoder.get_piece_size()))
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary has pieces that reach across words")
        self._one_space = len(self._encoder.encode("a ")) - len(self._encoder.encode("a"))
        self._whole: dict[str, int] = {}

    def _count(self, word: str) -> int:
        """Tokens of ``word``, which starts with a space."""
        found = self._whole.get(word)
        if found is None:
            # The encoder itself puts one space before what it gets.
            found = self._one_space if word == " " else len(self._encoder.encode(word[1:]))
            if len(word) <= self.LONGEST_KEPT:
                if len(self._whole) >= self.KEPT_WORDS:
                    self._whole.clear()
                self._whole[word] = found
        return found

    def _words(self, text: str) -> list[str]:
        return _WORD.findall(" " + text.replace(SPACE, " ")) if text else []

    def count(self, text: str) -> int:
        return sum(map(self._count, self._words(text)))

    def prefix_counts(self, text: str) -> np.ndarray:
        """Element ``i`` is the token count of ``text[:i]``."""
        counts, before = [0], 0
        for k, word in enumerate(self._words(text)):
            # A prefix of the text's first word lacks the space put before it.
            counts += [before + self._count(word[:i]) for i in range(2 if k == 0 else 1, len(word) + 1)]
            before += self._count(word)
        return np.array(counts, dtype=np.int64)

    def count_and_fit(self, text: str, budget: int) -> tuple[int, int]:
        """All tokens, and the length of the longest prefix of at most ``budget`` tokens."""
        words = self._words(text)
        ends = np.cumsum([0, *map(self._count, words)])
        if ends[-1] <= budget:
            return int(ends[-1]), len(text)
        k = int(np.searchsorted(ends, budget, side="right")) - 1  # words that fit whole
        length = sum(map(len, words[:k]))
        cut = next((i for i in range(len(words[k]) - 1, 0, -1) if ends[k] + self._count(words[k][:i]) <= budget), 0)
        return int(ends[-1]), max(0, length + cut - 1)


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def count_tokens(docs: DataFrame, id_column: str, text: str, budget: int, model_path: str | None = None) -> DataFrame:
    """``id, n_bytes, n_tokens, fits_chars`` for every row of ``docs``.

    ``fits_chars`` is the length of the longest prefix within ``budget`` tokens.
    A null text counts as empty (0 tokens). ``model_path`` defaults to
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names; it is read once
    where the job starts and sent to the tasks.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            found = [counter.count_and_fit(t.as_py() or "", budget) for t in batch.column(2)]
            counts = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts[:, 0]), pa.array(counts[:, 1])],
                names=[id_column, "n_bytes", "n_tokens", "fits_chars"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    n_bytes = F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes")
    return docs.select(id_column, n_bytes, text).mapInArrow(
        run, f"`{id_column}` {kind}, n_bytes long, n_tokens long, fits_chars long")
