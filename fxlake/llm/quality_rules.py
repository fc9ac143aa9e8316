"""Rule-based quality filter with a ledger of every rule's outcome.

Each text is measured once and every rule is evaluated once. The ledger keeps
the measurements and one bit per failed rule, so a policy (a named set of
rules) is a bit mask applied afterwards, and the effect of adding or leaving
out a rule is a count over the stored bits without reading a text again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.texts import words_of
from fxlake.session import ship_package

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
# Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Tai, Balinese, Javanese, Japanese and Chinese, with their punctuation.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u3000-\u312f\u31f0-\u31ff\u3400-\u9fff\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]+")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_unspaced")

# Rule name and its condition of failure, in bit order. New rules go to the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_capitals > word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars - n_unspaced > 15 * n_words",
}

# Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "2024-1": ("too_few_words", "repeated_passages", "many_symbols", "repeated_lines"),
    "2024-2": tuple(RULES),
}
CURRENT = "2024-2"


def _repeated(words: list[bytes]) -> int:
    """Words inside a five-word window that occurs twice or more in the text, its first place included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    window = ids[:n]
    # Number the distinct windows one word longer at a time: exact, without comparing hashes.
    for k in range(1, WINDOW):
        _, window = np.unique(window * len(number) + ids[k : n + k], return_inverse=True)
    starts = np.flatnonzero(np.bincount(window)[window] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; all zero for null and empty texts."""
    if not text:
        return (0,) * len(MEASURES)
    raw, words = text.encode(), words_of(text)
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, SPACES))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated(words),
        len(lines),
        len(raw) - len(raw.translate(None, CAPITALS)),
        0 if text.isascii() else sum(map(len, UNSPACED.findall(text))),
    )


def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure(t) for t in texts], columns=MEASURES)


def ledger(docs: DataFrame, text: str = "text", name: str = "ledger") -> DataFrame:
    """Add one struct column: the measurements and ``failed``, one bit per failed rule.

    Every row keeps its place, repeated rows and null ids included. A null or
    empty text measures zero everywhere and fails ``too_few_words`` only. An
    existing column called ``name`` is replaced.
    """
    ship_package(docs.sparkSession)
    measures = F.pandas_udf(_measures, ", ".join(f"{m} long" for m in MEASURES))
    measured = docs.withColumn(name, measures(F.col(text)))
    bits = [
        F.when(F.expr(_qualified(rule, name)), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        for bit, rule in enumerate(RULES.values())
    ]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn(name, F.col(name).withField("failed", failed))


def _qualified(rule: str, name: str) -> str:
    return " ".join(f"`{name}`.{part}" if part in MEASURES else part for part in rule.split())


def mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rejected(failed: Column, policy: str = CURRENT) -> Column:
    """Whether a policy rejects a document with these failure bits."""
    return failed.bitwiseAND(F.lit(mask(policy))) != 0


def keep_good(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The rows of ``docs`` that the policy accepts, with their own columns."""
    name = "_".join(["ledger", *docs.columns])
    return ledger(docs, name=name).filter(~rejected(F.col(name).failed, policy)).drop(name)


def ablation(failed: DataFrame, policy: str = CURRENT, column: str = "failed") -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only this rule rejects.

    Equal bit patterns are counted first, so the rules are looked up in at
    most two to the power of the number of rules rows.
    """
    patterns = failed.groupBy(F.col(column).alias("bits")).agg(F.count("*").alias("n"))
    names = list(RULES)
    chosen = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])
    return (
        patterns.select("bits", "n", F.explode(chosen).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits").bitwiseAND(F.lit(mask(policy))) == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_rejected_alone"),
        )
    )
