"""Packing by power-of-two decomposition.

The tokens of a document are cut into pieces whose lengths are powers of two: as many of the
longest as fit, then one for each binary digit of the rest.  Every piece is a sequence of its own,
so no sequence crosses documents and none needs padding.  Pieces of equal length share a bucket,
from which batches of one shape are drawn.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.texts import read_table, slices

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"  # the same vocabulary, for an encoder that is fast on words
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST = 2_048
END_ID = 1
MEMO_BYTES = 16 << 20   # words and ids that a worker remembers; as objects they take some times more

PIECE = "start long, length int, ids_crc32 long, ids binary, doc_tokens long"


class WordEncoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit bytes, with a bounded memo of words.

    The tokenizer splits a text before every blank that follows another character, so words can
    be encoded once and joined.  Texts with blanks in a row, other white space before a blank or
    a special token are encoded whole.
    """

    def __init__(self, folder: str):
        super().__init__()
        self.held = 0
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens={})

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if self.held >= MEMO_BYTES:
            self.clear()
            self.held = 0
        # None: the blank after this word belongs to a run of white space.
        value = None
        if word and not word[-1].isspace():
            value = np.array(self.words.encode_ordinary(" " + word), "<u4").tobytes()
        self[word] = value
        self.held += 2 * len(word) + len(value or b"")
        return value

    def encode(self, text: str) -> bytes:
        head, *words = text.split(" ")
        if not words or not head or head[-1].isspace() or any(s in text for s in self.special):
            return self._encode(text)
        found = [self[w] for w in words]
        return self._encode(text) if None in found else self._encode(head) + b"".join(found)


@cache
def load_encoder(folder: str) -> WordEncoder:
    return WordEncoder(folder)


def binary_lengths(total: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that add up to ``total``, the longest first: 21 becomes 16, 4 and 1."""
    whole, rest = divmod(total, longest)
    return [longest] * whole + [1 << k for k in range(rest.bit_length() - 1, -1, -1)
                                if rest >> k & 1]


def pack(docs: DataFrame, tokenizers: str, text: str = "text", longest: int = LONGEST,
         with_ids: bool = True) -> DataFrame:
    """One row per piece: the other columns of ``docs`` with the piece and its sequence.

    ``tokenizers`` is the folder of the vocabulary files, readable on every executor.  A null text is
    empty and gives one piece with the end id alone.  Repeated rows are packed each
    on its own.  ``with_ids`` adds the ids as little-endian unsigned 32-bit integers.  ``longest``
    must be a power of two.  Columns of ``docs`` named like those added are replaced.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")

    @F.pandas_udf(f"array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder(tokenizers)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            texts = batch.fillna("")
            # A batch may hold any amount of text; its pieces leave in slices.
            for first, last in slices(texts.str.len().to_numpy()):
                rows = []
                for value in texts.iloc[first:last]:
                    ids = encoder.encode(value) + end
                    pieces, start = [], 0
                    for length in binary_lengths(len(ids) // 4, longest):
                        own = ids[4 * start:4 * (start + length)]
                        pieces.append({"start": start, "length": length,
                                       "ids_crc32": zlib.crc32(own),
                                       "ids": own if with_ids else None,
                                       "doc_tokens": len(ids) // 4})
                        start += length
                    rows.append(pieces)
                yield pd.Series(rows, dtype=object)

    added = ["start", "length", "ids_crc32", "ids", "doc_tokens", "sequence_id", "offset", "bucket"]
    others = [c for c in docs.columns if c.lower() not in added and c != text]
    pieces = docs.select(*others, F.explode(cut(F.col(text))).alias("_piece"))
    fields = added[:5] if with_ids else [a for a in added[:5] if a != "ids"]
    return pieces.select(
        *others, *[F.col(f"_piece.{name}").alias(name) for name in fields],
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.log2(F.col("_piece.length").cast("double")).cast("int").alias("bucket"))


def packed_documents(spark: SparkSession, folder: str,
                     tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with the checksum of their ids and their sequence.

    ``tokenizers`` is the folder of the vocabulary files; TOKENIZER_DIR names it by default.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack(docs, tokenizers or os.environ["TOKENIZER_DIR"], with_ids=False).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        "doc_tokens", "sequence_id", "offset", "bucket")
