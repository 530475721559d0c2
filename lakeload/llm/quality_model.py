"""Document quality by co-training on two views.

One classifier sees only what a text looks like, the other only the page's
metadata (source, language, length). They start from the same labelled
documents. In each round, either one labels the unlabelled documents that it is
sure about, and the other learns from them. In the end both are calibrated on
documents kept aside, and their calibrated odds are multiplied, as views that
err independently of each other allow.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import labelled_sample, unit_hash
from lakeload.llm.linear import fit_logistic, logit, sigmoid

#: Kinds of bytes whose shares describe a text.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"|", b"#*$%&<>{}[]=+_@\\~^", b"\n", b" \t"]
_KIND = np.full(256, len(KINDS), np.uint8)
for _i, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _i
SOURCE_BUCKETS, LANG_BUCKETS, SIZES = 32, 16, 20


def content_features(text: bytes | None) -> np.ndarray:
    """Shares of kinds of characters, word lengths, and how much a text repeats itself."""
    text = text or b""
    shares = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=len(KINDS) + 1)[:len(KINDS)] / max(1, len(text))
    words = text.split()
    n = max(1, len(words))
    lines = text.split(b"\n")
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    return np.array([*np.sqrt(shares), np.log1p(len(words)), len(text) / n / 10, len(set(words)) / n ** 0.9, again,
                     1 - len(set(lines)) / len(lines)])


def page_features(source: str | None, lang: str | None, size: int) -> np.ndarray:
    """Source, language and length class, one number each set to 1."""
    x = np.zeros(SOURCE_BUCKETS + LANG_BUCKETS + SIZES)
    x[xxhash.xxh32_intdigest(source or "") % SOURCE_BUCKETS] = 1
    x[SOURCE_BUCKETS + xxhash.xxh32_intdigest(lang or "") % LANG_BUCKETS] = 1
    x[SOURCE_BUCKETS + LANG_BUCKETS + min(SIZES - 1, int(size).bit_length())] = 1
    return x


class View(NamedTuple):
    """A linear classifier on scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> View:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        return cls(mean, scale, *fit_logistic((x - mean) / scale, y, weights, l2=1e-3))

    def score(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale) @ self.coefficients + self.intercept


class QualityModel(NamedTuple):
    content: View
    page: View
    calibration: tuple[tuple[float, float], tuple[float, float]]  # slope and intercept of each view
    prior: float  # log-odds of a good document, which both views include
    threshold: float

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        views = [a * v.score(x) + b for v, x, (a, b) in zip((self.content, self.page), (content, page), self.calibration)]
        return sigmoid(views[0] + views[1] - self.prior)


def co_train(content: np.ndarray, page: np.ndarray, labels: np.ndarray, rounds: int = 4, sure: float = 0.97,
             pseudo_weight: float = 0.3, max_loss: float = 0.01) -> QualityModel:
    """Train on labels 1 (good), 0 (bad) and -1 (unlabelled).

    Every third labelled document is kept aside for calibration. The threshold
    is 0.5, or lower if that would reject over ``max_loss`` of its good documents.
    """
    known = np.flatnonzero(labels >= 0)
    aside, learn, pool = known[::3], np.setdiff1d(known, known[::3]), np.flatnonzero(labels < 0)
    views, given = (content, page), [(pool[:0], np.zeros(0))] * 2
    for _ in range(rounds):
        models = []
        for x, (rows, y) in zip(views, given):
            weights = np.concatenate([np.ones(len(learn)), np.full(len(rows), pseudo_weight)])
            models.append(View.fit(x[np.concatenate([learn, rows])], np.concatenate([labels[learn], y]), weights))
        chances = [sigmoid(m.score(x[pool])) for m, x in zip(models, views)]
        # What one view is sure about, the other one learns.
        certain = [(pool[(p > sure) | (p < 1 - sure)], (p[(p > sure) | (p < 1 - sure)] > 0.5).astype(float)) for p in chances]
        given = certain[::-1]
    y, raw = labels[aside], [m.score(x[aside]) for m, x in zip(models, views)]
    calibration = tuple((float(c[0]), i) for c, i in (fit_logistic(r[:, None], y, l2=1e-3) for r in raw))
    model = QualityModel(*models, calibration, float(logit(y.mean())), 0.5)
    good = model.score(content[aside], page[aside])[y == 1]
    return model._replace(threshold=float(min(0.5, np.quantile(good, max_loss))) if len(good) else 0.0)


def _features(docs: DataFrame, udf, columns: tuple[str, str, str]) -> DataFrame:
    text, source, lang = (F.col(c) for c in columns)
    return udf(text.cast("binary"), source.cast("string"), lang.cast("string"))


def _matrices(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    content = np.array([content_features(t) for t in texts])
    page = np.array([page_features(s, g, len(t or b"")) for t, s, g in zip(texts, sources, langs)])
    return content, page


COLUMNS = ("text", "source", "lang")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 3000, unlabelled: int = 3000,
        columns: tuple[str, str, str] = COLUMNS) -> QualityModel | None:
    """Train on at most ``per_class`` labelled documents of each class and about ``unlabelled`` others.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). None if one class has no documents.
    """
    rows = max(1, docs.count())
    ids = labelled_sample(labels, "quality", per_class, 9)
    # Only these columns, under names of their own: others may be called like those added here.
    own = ("_text", "_source", "_lang")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).alias(name) for c, name in zip(columns, own)))
    known = keyed.join(F.broadcast(ids), "doc_id")
    others = (keyed.filter(unit_hash(F.col("doc_id"), 13) < unlabelled / rows)
              .join(labels.select(F.col("doc_id").cast("long").alias("doc_id")), "doc_id", "left_anti").withColumn("label", F.lit(-1)))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series(list(np.hstack(_matrices(texts, sources, langs)))) if len(texts) else pd.Series([], dtype=object)

    drawn = [f.select("doc_id", "label", _features(f, features, own).alias("x")) for f in (known, others)]
    found = sorted(drawn[0].union(drawn[1]).collect(), key=lambda r: (xxhash.xxh64_intdigest(str(r.doc_id)), r.label, r.x))
    if not {0, 1} <= {r.label for r in found}:
        return None
    x, y = np.array([r.x for r in found]), np.array([r.label for r in found])
    width = x.shape[1] - SOURCE_BUCKETS - LANG_BUCKETS - SIZES
    return co_train(x[:, :width], x[:, width:], y)


def judge(docs: DataFrame, model: QualityModel | None, columns: tuple[str, str, str] = COLUMNS) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``kept`` to every row of ``docs``.

    Whole texts are read; NULL counts as empty, in the metadata too. Without a
    model everything is kept with score 1. Columns of these names in ``docs`` are
    replaced. Empty in, empty out.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "kept")]
    if model is None:
        return docs.select(*kept, F.lit(1.0).alias("score"), F.lit(True).alias("kept"))

    @F.pandas_udf("double")
    def scores(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series(model.score(*_matrices(texts, sources, langs)) if len(texts) else [], dtype="float64")

    return docs.select(*kept, _features(docs, scores, columns).alias("score")).withColumn("kept", F.col("score") >= model.threshold)
