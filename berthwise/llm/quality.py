"""Rule-based document quality, kept as a ledger of failure bits.

Every rule is evaluated once. The ledger stores the measurements and one bit per failed
rule, so a new policy, or the question what a rule costs, needs only bit arithmetic on the
ledger and never another pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise.llm import columnar

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
)

#: Rule name and the condition under which a document fails it, in the order of their bits.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("capitals", "2 * n_capitals > n_letters"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("long_words", "word_chars > 100 * n_words"),
)

#: Named policies: the rules a document must pass.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "web-1": ("few_words", "repeated_phrases", "symbols", "capitals"),
    "web-2": ("few_words", "repeated_phrases", "symbols", "capitals", "repeated_lines", "long_words"),
}

_CONTINUES = np.arange(256) & 0xC0 == 0x80
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _CAPITAL | ((np.arange(256) >= 97) & (np.arange(256) <= 122))
_SCHEMA = "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slices(batches):
        data, at = columnar.utf8(batch.column("text"))
        starts, ends, first = columnar.spans(columnar.NOT_SPACE[data], at)
        docs = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(first))
        salt = columnar.mix(docs + np.uint64(1))

        three = columnar.window_starts(first, 3)
        keys = columnar.windows(columnar.hash_spans(data, starts, ends), 3)[three] ^ salt[three]
        repeated = columnar.covered(three[columnar.twice(keys)[0]], 3, len(starts))

        line_starts, line_ends, first_line = columnar.spans(data != 10, at)
        has_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
        in_doc = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(first_line))
        line_keys = columnar.hash_spans(data, line_starts, line_ends) ^ columnar.mix(in_doc + np.uint64(1))
        again = columnar.twice(line_keys)[1] & has_word

        in_word = columnar.NOT_SPACE[data]
        columns = [
            np.diff(first),
            columnar.sums(in_word & ~_CONTINUES[data], at),
            columnar.sums(_SYMBOL[data], at),
            columnar.sums(has_word, first_line),
            columnar.sums(again, first_line),
            columnar.sums(repeated, first),
            columnar.sums(_LETTER[data], at),
            columnar.sums(_CAPITAL[data], at),
        ]
        arrays = [batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns)]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *MEASURES])


def quality_ledger(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failures``, one bit per rule.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words inside
    three-word windows that occur at least twice in the document, ``n_dup_lines`` the lines
    with a word that equal an earlier line. A null or empty text measures zero everywhere
    and fails ``few_words``. Repeated rows each get their own row.
    """
    measured = documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(_measure, _SCHEMA)
    bits = sum((F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)), F.lit(0))
    return measured.withColumn("failures", bits.cast("long"))


def policy_mask(policy: str) -> int:
    """The failure bits that a policy rejects."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only it rejects.

    ``only`` is how many more documents the policy would keep without the rule. An empty
    ledger gives zeros.
    """
    mask = policy_mask(policy)
    hit = ledger.select(F.col("failures").bitwiseAND(F.lit(mask)).alias("hit")).groupBy("hit").count()
    rules = ledger.sparkSession.createDataFrame(
        [(name, 1 << i) for i, (name, _) in enumerate(RULES) if mask >> i & 1], "rule string, bit long"
    )
    fails = F.col("hit").bitwiseAND(F.col("bit")) != 0
    return (
        rules.join(hit, fails, "left")
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("hit") == F.col("bit"), F.col("count"))), F.lit(0)).alias("only"),
        )
    )
