"""Finding secrets by fixed patterns and by how random a string looks.

Three patterns find assigned passwords, access keys and long hex numbers. What
they find, and the rest of the text, are labelled samples of random strings and
of ordinary identifiers. Two character-level Markov models learn from these;
any other long string that the first model explains far better is a secret too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import ids_and_texts, read_documents

#: Kind, pattern and least length (of the value for assignments, else of the match), in order of report.
PATTERNS = (
    ("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile(r"([0-9a-f]{32,})"), 32),
)
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET) + 1  # state 0 is anything else and marks both ends of a string
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Log-odds a string must reach, as few strings are secrets.
THRESHOLD = math.log(1e6)

Span = tuple[int, int, str]
CODES = np.zeros(256, np.int64)
CODES[list(ALPHABET)] = np.arange(1, STATES)


def known_spans(text: str) -> list[tuple[Span, int]]:
    """Spans (start, end, kind) found by the patterns, each with the start of its value."""
    found = [((m.start(), m.end(), kind), m.start(1)) for kind, pattern, least in PATTERNS
             for m in pattern.finditer(text) if m.end() - m.start(1) >= least]
    return sorted(found, key=lambda f: f[0][0])  # stable: kinds keep their order


def _steps(text: str) -> np.ndarray:
    """Each pair of neighbouring characters as one number."""
    codes = CODES[np.frombuffer(f" {text} ".encode("latin-1", "replace"), np.uint8)]
    return codes[:-1] * STATES + codes[1:]


def learn_ratio(texts: DataFrame) -> np.ndarray:
    """For each pair of characters, the log-likelihood ratio of random to ordinary strings.

    Both models are counted over all texts. One is added to each count, so
    without any sample every step is as likely as another.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            for text in batch["text"]:
                ordinary, end = [], 0
                for (_, stop, _), start in known_spans(text):
                    totals[1] += np.bincount(_steps(text[start:stop]), minlength=STATES * STATES)
                    ordinary.append(text[end:start])
                    end = max(end, stop)
                steps = _steps(" ".join([*ordinary, text[end:]]))
                totals[0] += np.bincount(steps, minlength=STATES * STATES)
        label, step = np.nonzero(totals)
        yield pd.DataFrame({"label": label, "step": step, "n": totals[label, step]})

    counts = np.ones((2, STATES * STATES))
    summed = texts.select("text").mapInPandas(count, "label long, step long, n long").groupBy("label", "step")
    for row in summed.agg(F.sum("n").alias("n")).collect():  # at most two rows for each pair of characters
        counts[row["label"], row["step"]] += row["n"]
    counts[:, 0] = 1  # between strings
    chances = counts.reshape(2, STATES, STATES)
    logs = np.log(chances / chances.sum(axis=2, keepdims=True)).reshape(2, -1)
    return logs[1] - logs[0]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """For each row: doc_id and spans, an array of (start, end, kind) in code points by start.

    Kind markov marks what only the models find; such spans never overlap those
    of the patterns. NULL text counts as empty. Each row is scanned by itself.
    """
    rows = ids_and_texts(docs, id_col, text_col)
    ratio = learn_ratio(rows)

    def spans(text: str) -> list[Span]:
        known = [span for span, _ in known_spans(text)]
        more = [(m.start(), m.end(), "markov") for m in CANDIDATE.finditer(text)
                if not any(a < m.end() and m.start() < b for a, b, _ in known)
                and ratio[_steps(m[0])].sum() >= threshold]
        return sorted(known + more, key=lambda s: s[0])

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
                [{"start": a, "end": b, "kind": k} for a, b, k in spans(text)] for text in batch["text"]]})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(found, f"doc_id {id_type}, spans array<struct<start: long, end: long, kind: string>>")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the secrets found in it."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] != "markov")
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return scan(read_documents(spark, root)).select(
        "doc_id", *(F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind, _, _ in PATTERNS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))
