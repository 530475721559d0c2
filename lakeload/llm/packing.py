"""Pack tokenised documents into training sequences of one length.

Documents are cut at the sequence length and the pieces are packed by first
fit decreasing: longest first, each into the first sequence with room. A
tournament tree over the sequences' free space finds that sequence in a few
steps. Packing runs independently in random groups of pieces, so memory stays
bounded and groups run side by side, at the price of a few partly filled
sequences per group.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTH = 2048
GROUP = 16_384
END_ID = 1
#: Distinct words whose ids a worker remembers.
REMEMBERED = 500_000
#: Marks that the tokeniser never joins with a letter before them.
MARKS = b".,;:!?#*$%&"


class WordTokenizer:
    """Token ids of whole texts, word by word.

    The tokeniser never joins anything across ASCII white space, so a text's ids
    are those of its words in turn. Frequent words are encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        if len(self.known) > REMEMBERED:  # the frequent words were learned first
            self.known = dict(islice(self.known.items(), REMEMBERED // 4))
        words = [t.split() for t in texts]
        self._learn(list(set(chain.from_iterable(words)).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, ws)) for ws in words]

    def _learn(self, new: list[bytes]) -> None:
        """Letters and the marks behind them are encoded apart, as many words differ in marks only."""
        known, stems = self.known, [w.rstrip(MARKS) for w in new]
        plain = [t.isalpha() for t in b" ".join(stems).decode().split(" ")]
        letters = list({s for s, ok in zip(stems, plain) if ok}.difference(known))
        for i in range(0, len(letters), 256):
            self._learn_together(letters[i:i + 256])
        for word, stem, ok in zip(new, stems, plain):
            if word not in known:
                marks = word[len(stem):]
                if ok and marks not in known:
                    known[marks] = self._ids(marks).tobytes()
                known[word] = known[stem] + known[marks] if ok else self._ids(word).tobytes()

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")

    def _learn_together(self, words: list[bytes]) -> None:
        """Encode words of letters in one call, unless one of them comes out as several words."""
        ids = self._ids(b" ".join(words))
        ends = np.flatnonzero(self.final[ids]) + 1
        if len(ends) == len(words):
            ids, ends = ids.tobytes(), (4 * ends).tolist()
            self.known.update((w, ids[i:j]) for w, i, j in zip(words, [0, *ends], ends))
        else:
            self.known.update((w, self._ids(w).tobytes()) for w in words)


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokeniser for each Python worker and file."""
    return WordTokenizer(path)


def pieces(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, keep_ids: bool = False,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole documents, end each with id 1, and cut them into pieces of at most ``length`` ids.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and
    ``doc_tokens``; with ``keep_ids`` also those numbers, as ``ids``. A NULL text
    counts as empty and gives one piece of one id. ``tokenizer_file`` is read on
    the executors. Repeated rows are tokenised like any others.
    """
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
    end = array("I", [END_ID]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        schema = pa.schema([(c, pa.binary() if c == "ids" else pa.int64()) for c in columns])
        for batch in batches:
            for i in range(0, len(batch), 256):  # words of a few documents at a time are held as objects
                part, out = batch.slice(i, 256).to_pydict(), []
                for doc_id, ids in zip(part["doc_id"], tokenizer.encode(part["text"])):
                    ids, size = ids + end, len(ids) // 4 + 1
                    for start in range(0, size, length):
                        piece = ids[4 * start:4 * (start + length)]
                        out.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), size, piece))
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out), schema)], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(cut, ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in columns))


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item.

    ``room`` is a tournament tree: its leaves are the bins' free space, every
    node above holds the larger of its two children, and the way down to the
    first bin with room turns left wherever the left child has enough.
    """
    leaves = 1 << max(0, min(len(lengths), 2 * sum(lengths) // capacity + 1) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size, node = lengths[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            left, right = room[2 * node], room[2 * node + 1]
            larger = left if left > right else right
            if room[node] == larger:
                break
            room[node] = larger
    return bins, offsets


def pack(cut: DataFrame, length: int = LENGTH, group: int = GROUP, seed: int = 11) -> DataFrame:
    """Give every piece its place: adds ``sequence_id`` and ``offset`` to the columns of ``cut``.

    ``cut`` has ``doc_id``, ``start`` and ``length``, at most ``length`` each.
    Offsets of a sequence are gapless from 0. Pieces are dealt out by a seeded
    hash, and each task packs ``group`` of them at a time. Tasks sort their
    pieces first, so a repeated task gives the same result. Empty in, empty out.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = [], TaskContext.get().partitionId() << 40

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal held, first
            rows, held = pa.Table.from_batches(held), []
            bins, offsets = first_fit_decreasing(rows["length"].to_pylist(), length)
            rows = rows.append_column("sequence_id", pa.array([first + b for b in bins], pa.int64()))
            first += max(bins) + 1
            return iter(rows.append_column("offset", pa.array(offsets, pa.int64())).to_batches())

        for batch in batches:
            for i in range(0, len(batch), group):
                held.append(batch.slice(i, group))
                if sum(map(len, held)) >= group:
                    yield from packed()
        if sum(map(len, held)):
            yield from packed()

    tasks = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (cut.withColumn("_lot", F.xxhash64("doc_id", "start", F.lit(seed))).repartition(tasks, "_lot")
             .sortWithinPartitions("_lot", "doc_id", "start").drop("_lot"))
    places = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return dealt.mapInArrow(place, T.StructType([*cut.schema.fields, *places]))
