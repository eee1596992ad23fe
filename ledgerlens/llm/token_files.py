"""Token ids of a corpus as ORC files that readers can split and prune.

Ids are run-length encoded integers in stripes; every stripe has row indexes and
a Bloom filter on the document id, so a reader can take single stripes, or skip
those that cannot hold a wanted document.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

STRIPE_BYTES = 32 << 20
LETTERS = ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
WORD = re.compile(f"([{LETTERS}]*)([.,!|#$%&*]*)")


class WordEncoder(dict):
    """Encode texts word by word and remember the ids of words seen before.

    Exact for tokenizers that drop white space and split letters from punctuation:
    no token then reaches across either.
    """

    KEPT_WORDS, LONGEST_KEPT = 1_000_000, 64

    def __init__(self, definition: bytes):
        super().__init__({"": b""})
        self._encoder = Tokenizer.from_str(definition.decode())
        self._long: list[str] = []
        # What the model gets for each letter; None if letters change by their neighbours or tokens of their own look like words.
        forms = [self._pieces(c) for c in LETTERS]
        alone = self._pieces(LETTERS) == ["".join(p for form in forms for p in form)]
        added = any(WORD.fullmatch(t.content) for t in self._encoder.get_added_tokens_decoder().values())
        self._forms = str.maketrans({c: "".join(form) for c, form in zip(LETTERS, forms)}) if alone and not added else None
        self._model = self._encoder.model

    def _pieces(self, text: str) -> list[str]:
        normalizer, splitter = self._encoder.normalizer, self._encoder.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def __missing__(self, word: str) -> bytes:
        """The ids of a new word; one that ends in marks is put together from both parts.

        Only Latin letters are treated so: others can turn into a letter and an accent,
        which would join the mark.
        """
        parts = WORD.fullmatch(word) if self._forms else None
        if parts is None or not parts[1]:
            ids = self._encoder.encode(word, add_special_tokens=False).ids
            found = array("I", ids).tobytes()
        elif parts[2]:
            found = self[parts[1]] + self[parts[2]]
        else:
            found = array("I", [t.id for t in self._model.tokenize(word.translate(self._forms))]).tobytes()
        self[word] = found
        if len(word) > self.LONGEST_KEPT:
            self._long.append(word)
        return found

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        out = b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        for word in self._long:
            self.pop(word, None)
        self._long.clear()
        if len(self) > self.KEPT_WORDS:
            self.clear()
            self[""] = b""
        return out


@lru_cache(maxsize=2)
def _encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)


def write_token_files(
    docs: DataFrame, path: str, id_column: str, text: str, end_id: int, tokenizer_path: str | None = None,
) -> None:
    """Write ``part, offset, id, n_tokens, ids`` in ascending order of ``id_column``.

    Each document's ids end with ``end_id``; ``offset`` counts the ids before it in
    its part. A null text is empty, null ids come first, rows with equal ids are
    ordered by their text. ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in
    the folder ``TOKENIZER_DIR`` names.
    """
    source = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(source, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset = _encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = [encoder.encode(t.as_py() or "") + end for t in batch.column(1)]
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)])
            ids = np.frombuffer(b"".join(rows), dtype="<i4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(rows), part, dtype=np.int32)), pa.array(offset + ends[:-1]),
                    batch.column(0), pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(ids)),
                ],
                names=["part", "offset", id_column, "n_tokens", "ids"],
            )
            offset += int(ends[-1])

    kind = docs.schema[id_column].dataType.simpleString()
    ordered = (
        docs.select(F.col(id_column), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("tie"))
        .repartitionByRange(id_column, "tie").sortWithinPartitions(id_column, "tie").select(id_column, "text")
    )
    (
        ordered.mapInArrow(encode, f"part int, offset long, `{id_column}` {kind}, n_tokens long, ids array<int>")
        .write.option("orc.bloom.filter.columns", id_column).option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.create.index", "true").option("compression", "zstd").orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows; filters on the document id skip stripes without it."""
    return spark.read.orc(path)


def token_file_index(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    files = read_token_files(spark, path)
    before = F.coalesce(
        F.sum("length").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each written part, so neither the ordering nor the broadcast grows with the documents.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("length")).select("part", before.alias("base"))

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, type=pa.int64())], names=[id_column, "start", "n_tokens", "ids_crc32"])

    kind = files.schema[id_column].dataType.simpleString()
    return (
        files.join(F.broadcast(parts), "part")
        .select(id_column, (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids")
        .mapInArrow(checksum, f"`{id_column}` {kind}, start long, n_tokens long, ids_crc32 long")
    )
