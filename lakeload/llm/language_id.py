"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed byte 3-grams and
4-grams, and a linear softmax over that average gives the language. Both are
trained by stochastic gradient descent on a bounded sample. As everything
after the hashing is linear, embeddings and softmax fold into one small matrix
for prediction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import unit_hash

BUCKETS = 1 << 13
UNKNOWN = "und"
BLOCK = 1 << 20
#: Scales averages of many embeddings to a size that gradient descent handles well.
GAIN = 64.0
#: Bytes as the features see them: letters in lower case, all other ASCII characters as a space.
_SEEN = np.array([b if b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], np.uint32)


class LanguageModel(NamedTuple):
    languages: list[str]
    matrix: np.ndarray  # bucket x language
    bias: np.ndarray
    threshold: float  # scores below it are rejected


def subword_counts(text: bytes | None) -> np.ndarray:
    """How often each bucket of hashed subwords occurs in a whole text."""
    seen = _SEEN[np.frombuffer(b" " + (text or b"") + b" ", np.uint8)]
    counts = np.zeros(BUCKETS, np.int64)
    for i in range(0, len(seen), BLOCK):
        b = seen[i:i + BLOCK + 3]  # blocks overlap by what a subword needs
        three = b[:-2] | b[1:-1] << 8 | b[2:] << 16
        four = three[:-1] | b[3:] << 24
        for grams in (three[:BLOCK], four[:BLOCK]):
            counts += np.bincount(grams * np.uint32(2654435761) >> 19, minlength=BUCKETS)
    return counts


def _averages(packed: list[bytes]) -> np.ndarray:
    x = np.zeros((len(packed), BUCKETS), np.float32)
    for row, data in zip(x, packed):
        bucket, count = np.frombuffer(data, "<u4").reshape(2, -1)
        row[bucket] = GAIN * count / max(1, count.sum())
    return x


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(packed: list[bytes], labels: list[str], dimensions: int = 16, epochs: int = 30, rate: float = 0.5,
          precision: float = 0.995, seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the sample, and calibrate them on the rest.

    Calibration divides the scores by the temperature with the best likelihood
    and sets the lowest threshold at which accepted predictions reach ``precision``.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    order = rng.permutation(len(y))
    held, fit = np.split(order, [len(order) // 5])
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    softmax = np.zeros((dimensions, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            x = _averages([packed[i] for i in batch])
            hidden = x @ embeddings
            wrong = _softmax(hidden @ softmax + bias)
            wrong[np.arange(len(batch)), y[batch]] -= 1
            wrong /= len(batch)
            back = wrong @ softmax.T
            softmax -= pace * hidden.T @ wrong
            bias -= pace * wrong.sum(axis=0)
            embeddings -= pace * x.T @ back
    matrix = embeddings @ softmax
    check = held if len(held) else fit
    raw = np.vstack([_averages([packed[i]]) @ matrix + bias for i in check])
    likelihood = {t: np.log(_softmax(raw / t)[np.arange(len(check)), y[check]] + 1e-12).mean() for t in np.geomspace(0.2, 5, 25)}
    heat = max(likelihood, key=likelihood.get)
    scores = _softmax(raw / heat)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == y[check]
    passing = [t for t in np.unique(best) if right[best >= t].mean() >= precision]
    return LanguageModel(languages, (matrix / heat).astype(np.float32), bias / heat, float(min(passing, default=1.0)))


def fit(docs: DataFrame, sample: int = 2400, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Train on about ``sample`` documents, shared out equally among the languages; None if no row has a language."""
    named = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in named.groupBy(lang_col).count().collect()}  # one row per language
    if not sizes:
        return None
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, sample / len(sizes) / n)))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        def pack(text: bytes) -> bytes:
            counts = subword_counts(text)
            bucket = np.flatnonzero(counts)
            return np.concatenate([bucket, counts[bucket]]).astype("<u4").tobytes()

        return texts.map(pack)

    drawn = (named.filter(unit_hash(F.col(id_col), 5) < shares[F.col(lang_col)])
             .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), packed(F.col(text_col).cast("binary")).alias("x")))
    rows = sorted(drawn.collect(), key=lambda r: (r.id is None, r.id, r.x))
    if not rows:
        return None
    return train([bytes(r.x) for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to every row of ``docs``.

    ``accepted`` is false where the score is below the model's threshold. A text
    that is NULL or has no letter is ``und`` with score 0 and not accepted, and so
    is every text if there is no model. Only the text is looked at. Columns of
    these names in ``docs`` are replaced. Empty in, empty out.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    found = nothing
    if model is not None:
        matrix, bias, languages = model.matrix, model.bias, np.array(model.languages, object)

        @F.pandas_udf("lang string, score double")
        def predict(texts: pd.Series) -> pd.DataFrame:
            z = np.empty((len(texts), len(languages)))
            for i, text in enumerate(texts):
                counts = subword_counts(text)
                z[i] = GAIN / max(1, counts.sum()) * (counts @ matrix) + bias
            p = _softmax(z) if len(z) else z
            return pd.DataFrame({"lang": languages[p.argmax(axis=1)], "score": p.max(axis=1)})

        found = F.when(F.col(text_col).rlike(r"\p{L}"), predict(F.col(text_col).cast("binary"))).otherwise(nothing)
    threshold = 2.0 if model is None else model.threshold
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    return (docs.select(*kept, found.alias("_found"))
            .select(*kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"),
                    ((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= threshold)).alias("accepted")))
