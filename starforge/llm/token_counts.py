"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

Neighbouring chunks overlap and are joined at a word start that both contain.  No piece of the
vocabulary has a blank after another character (checked when the model is loaded), so no merge can
cross such a place, whatever surrounds it.  The offsets of the earlier chunk must show a token
starting there; if they don't, or if the overlap holds no word start, the overlap is widened.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.texts import read_table, slices

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
MANY_TOKENS = 4_096
BLANK = "▁"  # how the vocabulary writes a blank


@cache
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """Load a model and make sure that word starts are stable boundaries in it."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(model.get_piece_size()):
        if BLANK in model.id_to_piece(i).lstrip(BLANK):
            raise ValueError(f"piece {i} of {path} joins two words, so chunks cannot be spliced")
    return model


def word_start(text: str, start: int, end: int) -> int | None:
    """First blank in [start, end) that follows another character; ``start`` must be positive."""
    at = text.find(" ", start, end)
    while at != -1 and text[at - 1] in (" ", BLANK):
        at = text.find(" ", at + 1, end)
    return None if at == -1 else at


def count_tokens(model: sentencepiece.SentencePieceProcessor, text: str,
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, the same as in one piece; the model sees about ``chunk`` characters."""
    total = start = skipped = 0
    end, wide = chunk, overlap
    while end < len(text):
        splice = word_start(text, max(start + 1, end - wide), end)
        if splice is not None:
            begin = start + skipped
            offsets = model.encode(text[begin:end], return_type="offset_mapping")["offsets"]
            kept = bisect_left(offsets, splice - begin, key=itemgetter(0))
            if kept < len(offsets) and offsets[kept][0] == splice - begin:
                total += kept
                # The model puts a blank before each text; here it stands for the one at the splice.
                start, skipped = splice, 1
                end, wide = start + chunk, overlap
                continue
        end, wide = end + wide, 2 * wide
    return total + len(model.encode(text[start + skipped:], return_type="numpy"))


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text",
                      into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text as ``into``; null and empty texts have none.

    ``model_path`` must be readable on every executor.  A column already named ``into`` is
    replaced.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_path)
        for batch in batches:
            texts = batch.fillna("").tolist()
            found: list[int] = []
            for start, end in slices([len(t) for t in texts], 500_000):
                part = texts[start:end]
                if max(map(len, part)) <= CHUNK_CHARS:
                    found += map(len, model.encode(part, return_type="numpy", num_threads=1))
                else:
                    found += [count_tokens(model, t) for t in part]
            yield pd.Series(found, dtype="int64")

    return docs.withColumn(into, count(F.col(text)))


def document_tokens(spark: SparkSession, folder: str,
                    tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than MANY_TOKENS.

    ``tokenizers`` is the folder of the vocabulary files; TOKENIZER_DIR names it by default.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > MANY_TOKENS).alias("over_limit"))
