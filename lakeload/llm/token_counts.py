"""Exact token counts of whole texts, however long they are.

A tokeniser's memory and time grow with the text that it gets at once. Huge
texts are therefore encoded in overlapping chunks, and the chunks' tokens are
spliced where they provably continue each other.

Byte-pair encoding merges neighbours in a fixed order of preference, so tokens
are those of the whole text exactly if every two neighbours among them would
stay apart when encoded alone. Neighbours within one chunk do. Where two chunks
hold the same token at the same place, the first chunk's tokens before it and
the second one's from it on have only such neighbours, and the splice is exact.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters encoded at once, and how many of them two chunks share at first.
CHUNK, OVERLAP = 1 << 15, 256
LIMIT = 4096


class ChunkedTokenizer:
    """Token ids as the sentencepiece library gives them for a whole text.

    ``path`` names a byte-pair encoding model that falls back on bytes and
    leaves texts as they are, so that the length of a token is known from its id.
    """

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as f:
            model = ModelProto.FromString(f.read())
        kinds = {p.type for p in model.pieces}
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
                or model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces
                or kinds & {ModelProto.SentencePiece.USER_DEFINED, ModelProto.SentencePiece.UNUSED}):
            raise ValueError(f"{path} is not a plain byte-pair encoding with byte fallback")
        self.whole = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        model.normalizer_spec.add_dummy_prefix = False  # a chunk may begin within a word
        self.part = SentencePieceProcessor(model_proto=model.SerializeToString())
        # A character that is spelled in bytes counts at its first one.
        values = [re.fullmatch("<0x(..)>", p.piece) if p.type == p.BYTE else None for p in model.pieces]
        self.later_byte = np.array([bool(v) and 0x80 <= int(v[1], 16) < 0xC0 for v in values])
        self.lengths = np.array([1 if v else len(p.piece) for v, p in zip(values, model.pieces)]) * ~self.later_byte
        self.chunk, self.overlap = chunk, overlap

    def _encode(self, text: str, start: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk, and the place in the text where each begins."""
        ids = np.array(self.part.encode(text[start:start + size]), np.int64)
        return ids, start + np.cumsum(self.lengths[ids]) - self.lengths[ids]

    def _shared(self, ids: np.ndarray, places: np.ndarray, more: np.ndarray, more_places: np.ndarray) -> tuple[int, int] | None:
        """Where the first token that both chunks hold at the same place is in each of them."""
        keys = [np.where(self.later_byte[i], -1 - k, p * len(self.lengths) + i) for k, (i, p) in enumerate([(ids, places), (more, more_places)])]
        _, at, then = np.intersect1d(*keys, return_indices=True)
        return (int(at[0]), int(then[0])) if len(at) else None

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text of any length."""
        text = self.prefix + text if text else text
        chunk = self.chunk
        while (ids := self._spliced(text, chunk)) is None:
            chunk *= 2
        return ids

    def _spliced(self, text: str, chunk: int) -> np.ndarray | None:
        """None if two chunks of this size have nothing in common that could join them."""
        done, end = [], chunk
        ids, places = self._encode(text, 0, chunk)
        while end < len(text):
            overlap, joint = self.overlap, None
            while joint is None:
                if overlap >= chunk:
                    return None
                # Beginning where a token does makes an early match likely.
                first = max(0, int(np.searchsorted(places, end - overlap, "right")) - 1)
                begin = int(places[first])
                more, more_places = self._encode(text, begin, end - begin + chunk)
                joint = self._shared(ids[first:], places[first:], more, more_places)
                overlap *= 2
            done.append(ids[:first + joint[0]])
            ids, places, end = more[joint[1]:], more_places[joint[1]:], end + chunk
        return np.concatenate([*done, ids])

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        short = iter(self.whole.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(short) if len(t) <= self.chunk else self.encode(t)) for t in texts]


@cache
def _tokenizer(path: str) -> ChunkedTokenizer:
    """One tokeniser for each Python worker and file."""
    return ChunkedTokenizer(path)


def count_tokens(docs: DataFrame, model_file: str, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How long each text is, in UTF-8 bytes and in tokens, and whether it has more than ``limit`` tokens.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit``. Whole texts are counted, without tokens for begin and end;
    what looks like a special token is ordinary text. NULL counts as empty, and
    an empty text has no tokens. ``model_file`` is read on the executors.
    Repeated rows are counted like any others. Empty in, empty out.
    """
    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counts, texts = [], texts.tolist()
        for i in range(0, len(texts), 64):  # ids of a few texts at a time are held as objects
            counts += _tokenizer(model_file).count(texts[i:i + 64])
        return pd.Series(counts, dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
