"""Language identification with one character language model per language.

Each language has an interpolated Kneser-Ney model over the letters of its words. Counting runs
over all labelled documents in Spark; a model is a few sorted arrays of packed n-grams with their
log-probabilities. A document gets the language whose model needs the fewest bits per letter, and
is rejected when even that model needs clearly more than it does on its own training text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.llm import columnar

# Letters become 6-bit symbols and four of them one number, so a language has at most 2^24
# different n-grams (134 MB of arrays; written languages use well under 1% of them). This
# bounds what is collected and broadcast, however large the corpus.
ORDER, BITS = 4, 6
_SYMBOLS = 1 << BITS
_CODE_POINTS = 0x30000

UNDETERMINED = "und"
# A document is rejected when its bits per letter exceed its language's own by this share and
# by this many standard errors.
REJECT_SHARE, REJECT_ERRORS = 0.5, 5.0
# How many letters count as independent evidence in the score, at most.
_SCORE_LETTERS = 100


def symbol_table() -> np.ndarray:
    """Symbol of each code point: 0 for anything but a letter, 1 to 26 for a to z, else a hash."""
    table = np.zeros(_CODE_POINTS, np.uint8)
    for cp in range(_CODE_POINTS):
        letter = chr(cp)
        if letter.isalpha() or unicodedata.category(letter) in ("Mn", "Mc"):
            low = ord(letter.lower()[0])
            table[cp] = low - 96 if 97 <= low <= 122 else 27 + low % (_SYMBOLS - 27)
    return table


def _grams(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(packed n-gram at every letter and word end, first n-gram of each text plus the total).

    The symbols before the start of a word count as 0, so n-grams never join two words or texts.
    """
    texts = [t or "" for t in texts]
    points = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = table[points % _CODE_POINTS]
    keep = symbols != 0
    keep[1:] |= keep[:-1].copy()
    at = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=at[1:])
    first = np.searchsorted(np.flatnonzero(keep), at)
    symbols = symbols[keep].astype(np.uint32)
    gram, inside = symbols.copy(), np.ones(len(symbols), bool)
    for back in range(1, ORDER):
        before = np.zeros_like(symbols)
        before[back:] = symbols[:-back]
        inside &= before != 0
        gram |= np.where(inside, before, 0).astype(np.uint32) << np.uint32(BITS * back)
    return gram, first


@dataclass
class CharacterModel:
    """Per order: sorted n-grams with log-probabilities, and sorted contexts with back-off weights."""

    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    bits: float
    spread: float

    def score(self, gram: np.ndarray) -> np.ndarray:
        """Log2-probability of the last letter of each n-gram given the ones before it."""
        out = np.zeros(len(gram))
        todo = np.arange(len(gram))
        for order in range(ORDER - 1, -1, -1):
            part = gram[todo] & np.uint32((1 << BITS * (order + 1)) - 1)
            seen, at = _find(self.grams[order], part)
            out[todo[seen]] += self.logs[order][at[seen]]
            todo, part = todo[~seen], part[~seen]
            known, at = _find(self.contexts[order], part >> np.uint32(BITS))
            out[todo[known]] += self.backoffs[order][at[known]]
        out[todo] -= BITS
        return out


def _find(among: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values, at


def fit_model(grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Interpolated Kneser-Ney from the sorted n-grams of one language and how often each occurs."""
    keys, tallies = [grams], [counts.astype(np.float64)]
    for order in range(ORDER - 1, 0, -1):
        shorter, kinds = np.unique(keys[0] & np.uint32((1 << BITS * order) - 1), return_counts=True)
        keys.insert(0, shorter)
        tallies.insert(0, kinds.astype(np.float64))
    logs, contexts, backoffs, lower = [], [], [], None
    for order in range(ORDER):
        once, two = (tallies[order] == 1).sum(), (tallies[order] == 2).sum()
        discount = once / (once + 2 * two) if once and two else 0.5
        context, which, kinds = np.unique(keys[order] >> np.uint32(BITS), return_inverse=True, return_counts=True)
        total = np.bincount(which, tallies[order])
        rest = discount * kinds / total
        if lower is None:
            below = np.full(len(keys[order]), 1 / _SYMBOLS)
        else:
            below = lower[np.searchsorted(keys[order - 1], keys[order] & np.uint32((1 << BITS * order) - 1))]
        lower = np.maximum(tallies[order] - discount, 0) / total[which] + rest[which] * below
        logs.append(np.log2(lower))
        contexts.append(context)
        backoffs.append(np.log2(rest))
    weight = counts / counts.sum()
    mean = -(weight * logs[-1]).sum()
    return CharacterModel(keys, logs, contexts, backoffs, mean, float(np.sqrt((weight * (logs[-1] + mean) ** 2).sum())))


def fit_languages(documents: DataFrame) -> dict[str, CharacterModel]:
    """A model per ``lang`` from every document with a text and a language."""
    table = symbol_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in columnar.slices(batches):
            gram, first = _grams(batch.column("text").to_pylist(), table)
            names, codes = np.unique(batch.column("lang").to_pylist(), return_inverse=True)
            packed = np.repeat(codes.astype(np.uint64), np.diff(first)) << np.uint64(BITS * ORDER) | gram
            found, counts = np.unique(packed, return_counts=True)
            lang = pa.array(names).take(pa.array((found >> np.uint64(BITS * ORDER)).astype(np.int64)))
            gram = pa.array((found & np.uint64((1 << BITS * ORDER) - 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([lang.cast(pa.string()), gram, pa.array(counts)], ["lang", "gram", "n"])

    usable = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counted = usable.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    models = {}
    for lang, rows in counted.toPandas().groupby("lang"):
        rows = rows.sort_values("gram")
        models[lang] = fit_model(rows["gram"].to_numpy(np.uint32), rows["n"].to_numpy())
    return models


def identify(documents: DataFrame, models: dict[str, CharacterModel]) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    ``lang_pred`` is the language with the fewest bits per letter, the first in code-point order
    among equals, or ``und`` where the text is null, has no letter or no model was learned; those
    have score 0. ``accepted`` is false for them and for texts too unlike any known language.
    """
    langs = sorted(models)
    learned = documents.sparkSession.sparkContext.broadcast(([vars(models[x]) for x in langs], symbol_table()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, table = learned.value
        known = [CharacterModel(**f) for f in fields]
        place = np.zeros(1 << BITS * ORDER, np.int32)
        for batch in columnar.slices(batches):
            texts = batch.column("text").to_pylist()
            gram, first = _grams(texts, table)
            letters = np.diff(first)
            # Marks and emoji have symbols too, but don't make a text; the search ends at the first letter.
            ok = np.array([any(map(str.isalpha, t or "")) for t in texts], bool) & bool(known)
            best = np.full(len(letters), len(known))
            score, accepted = np.zeros(len(letters)), np.zeros(len(letters), bool)
            if ok.any():
                found = np.unique(gram)
                place[found] = np.arange(len(found))
                where = place[gram]
                bits = np.empty((len(known), len(letters)))
                for i, model in enumerate(known):
                    total = np.zeros(len(gram) + 1)
                    np.cumsum(-model.score(found)[where], out=total[1:])
                    bits[i] = (total[first[1:]] - total[first[:-1]]) / np.maximum(letters, 1)
                lead = np.exp2(-(bits - bits.min(axis=0)) * np.minimum(letters, _SCORE_LETTERS))
                own, error = np.array([m.bits for m in known]), np.array([m.spread for m in known])
                best = np.where(ok, bits.argmin(axis=0), len(known))
                score = np.where(ok, 1 / lead.sum(axis=0), 0)
                pick = np.minimum(best, len(known) - 1)
                most = own[pick] * (1 + REJECT_SHARE) + REJECT_ERRORS * error[pick] / np.sqrt(np.maximum(letters, 1))
                accepted = ok & (bits.min(axis=0) <= most)
            names = pa.array([*langs, UNDETERMINED], pa.string()).take(pa.array(best))
            columns = [batch.column("doc_id"), names, pa.array(score), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    narrow = documents.select(F.col("doc_id").cast("long"), "text")
    return narrow.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")
