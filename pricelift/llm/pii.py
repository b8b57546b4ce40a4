"""Personal data by fixed patterns and a semi-Markov conditional random field.

The patterns find what is written in the usual way. The field scores whole
candidate spans - several white-space separated words at once - and a dynamic
programme over spans of bounded length chooses boundaries and kinds together, so
it also finds entities that the greedy patterns run together or miss.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from pricelift.llm.common import free_name, hash_share

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
MAX_WORDS = 6

SIGNAL = re.compile(r"[0-9@]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Runs of digits are only entered at their start, which changes no match.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
EDGES = ".,;:!?\"'<>[]{}"

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    total = sum(int(d) for d in number[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])) % 10 == 0


def small_parts(ip: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in ip.split("."))


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by kind, each kind from left to right."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            out.append(("email", start, end := m.end()))
        at = text.find("@", max(at + 1, end))
    out += [("ip", *m.span()) for m in IP.finditer(text) if small_parts(m[0])]
    out += [("card", *m.span()) for m in CARD.finditer(text)
            if 16 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]


def regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or ``@``, as (start, end) without outer punctuation."""
    run: list[tuple[int, int]] = []
    for m in re.finditer(r"\S+", text):
        a, b = m.span()
        if not SIGNAL.search(m[0]):
            if run:
                yield run
            run = []
            continue
        while text[a] in EDGES:
            a += 1
        while text[b - 1] in EDGES:
            b -= 1
        run.append((a, b))
    if run:
        yield run


def span_features(span: str, words: int) -> tuple[str, ...]:
    """What the field sees of a whole candidate span."""
    d = digits(span[:200])
    shape = re.sub("[0-9]+", "0", re.sub("[A-Za-z]+", "a", span[:200]))
    return ("any", f"words={words}", f"digits={min(len(d), 20)}", f"shape={shape[:24]}",
            f"plus={span[0] == '+'}", f"letters={'a' in shape}", f"mail={bool(re.fullmatch('[^@ ]+@[^@ ]+[.][^@ ]+', span))}",
            f"card={16 <= len(d) <= 19 and luhn(d) and not re.search('[^0-9 -]', span)}",
            f"quad={shape == '0.0.0.0' and small_parts(span)}",
            f"dial={8 <= len(d) <= 15 and bool(re.fullmatch('[+]?[0-9 ().-]+', span))}/{span[0] == '+'}/{words > 1}")


def spans_to(text: str, run: list[tuple[int, int]], j: int) -> dict[tuple[int, int], tuple[str, ...]]:
    """The features of every span of at most ``MAX_WORDS`` words that ends before word ``j`` of a run."""
    return {(i, j): span_features(text[run[i][0]:run[j - 1][1]], j - i) for i in range(max(0, j - MAX_WORDS), j)}


def lattice(text: str, run: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[str, ...]]:
    """The features of every span of at most ``MAX_WORDS`` words of a run."""
    return {at: fs for j in range(1, len(run) + 1) for at, fs in spans_to(text, run, j).items()}


@dataclass
class SpanField:
    """Weights of (kind, feature); a span that is no entity has one word and kind ``other``."""

    weights: dict[tuple[str, str], float]

    def potentials(self, spans: dict) -> dict[tuple[int, int], dict[str, float]]:
        return {(i, j): {k: sum(self.weights.get((k, f), 0.0) for f in fs)
                         for k in (KINDS if j - i > 1 else (*KINDS, OTHER))} for (i, j), fs in spans.items()}

    def decode(self, text: str) -> list[Span]:
        """The best segmentation of every run; its entities by position."""
        out = []
        for run in regions(text):
            best: list[tuple[float, int, str]] = [(0.0, 0, OTHER)]
            for j in range(1, len(run) + 1):  # only the spans to j are held, so long tables of numbers fit
                best.append(max((best[i][0] + s, i, k)
                                for (i, _), by_kind in self.potentials(spans_to(text, run, j)).items()
                                for k, s in by_kind.items()))
            j = len(run)
            while j:
                _, i, kind = best[j]
                if kind != OTHER:
                    out.append((kind, run[i][0], run[j - 1][1]))
                j = i
        return sorted(out, key=lambda s: s[1])


def _log_sum(x: list[float]) -> float:
    top = max(x)
    return top + float(np.log(sum(np.exp(v - top) for v in x)))


def fit_field(texts: list[str], steps: int = 60, rate: float = 0.3, ridge: float = 1e-3,
              max_runs: int = 400) -> SpanField:
    """Maximum-likelihood weights, taught by the runs that the fixed patterns explain.

    A run teaches where pattern matches line up with its words; runs in which a
    pattern matched across entities are left out. Runs with equal features count
    once per occurrence, and the ``max_runs`` most frequent kinds of run are used.
    """
    seen: Counter = Counter()
    for text in texts:
        matches = {(a, b): k for k, a, b in pattern_spans(text)}
        loose = [m.span() for p in (PHONE, CARD) for m in p.finditer(text)]
        for run in regions(text):
            if len(run) > 12:
                continue
            gold, at = [], 0
            while at < len(run):
                j = next((j for j in range(min(len(run), at + MAX_WORDS), at, -1)
                          if (run[at][0], run[j - 1][1]) in matches), None)
                gold.append((at, j or at + 1, matches[run[at][0], run[j - 1][1]] if j else OTHER))
                at = j or at + 1
            torn = any((a, b) not in matches and any(a <= run[i][0] < b for i in range(len(run)))
                       and " " in text[a:b] for a, b in loose)
            if not torn:
                seen[tuple(sorted(lattice(text, run).items())), tuple(gold)] += 1
    runs = [(dict(spans), gold, np.log1p(n)) for (spans, gold), n in seen.most_common(max_runs)]
    model = SpanField({})
    for step in range(steps if runs else 0):
        slope: Counter = Counter()
        for spans, gold, n in runs:
            scores, size = model.potentials(spans), max(j for _, j in spans)
            forward, backward = [0.0], [0.0] * (size + 1)
            for j in range(1, size + 1):
                forward.append(_log_sum([forward[i] + s for i in range(max(0, j - MAX_WORDS), j)
                                         for s in scores[i, j].values()]))
            for i in range(size - 1, -1, -1):
                backward[i] = _log_sum([backward[j] + s for j in range(i + 1, min(size, i + MAX_WORDS) + 1)
                                        for s in scores[i, j].values()])
            for (i, j), by_kind in scores.items():
                for k, s in by_kind.items():
                    p = float(np.exp(forward[i] + s + backward[j] - forward[size]))
                    if p > 1e-6:
                        for f in spans[i, j]:
                            slope[k, f] -= n * p
            for i, j, k in gold:
                for f in spans[i, j]:
                    slope[k, f] += n
        total = sum(n for *_, n in runs)
        for key, g in slope.items():
            old = model.weights.get(key, 0.0)
            model.weights[key] = old + rate * (6 * g / total ** 0.5 / (1 + step) ** 0.5 - ridge * old)
    return model


def sample_texts(docs: DataFrame, text: str = "text", rows: int = 2000, max_bytes: int = 20_000) -> list[str]:
    """At most ``rows`` different texts with a digit or ``@``, of up to ``max_bytes`` bytes, in hash order.

    In large tables they are chosen by hash among about four times as many such texts.
    """
    usable = (docs.select(F.col(text).alias("text")).where(F.octet_length("text") <= max_bytes)
              .where(F.col("text").rlike("[0-9@]")))
    different = usable.select(F.xxhash64("text")).distinct()
    chosen = usable.where(hash_share("text", 4 * rows, different)).distinct()
    return [r.text for r in chosen.orderBy(F.xxhash64("text"), "text").limit(rows).collect()]


def all_spans(text: str, model: SpanField) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and those with the field's spans that overlap none of them, by kind and start."""
    if not SIGNAL.search(text):
        return [], []
    base = pattern_spans(text)
    more = [s for s in model.decode(text) if not any(s[1] < b and a < s[2] for _, a, b in base)]
    return base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join(out) + text[at:]


SPAN_TYPE = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                      T.StructField("end", T.IntegerType())]))


def find_personal_data(docs: DataFrame, model: SpanField, text: str = "text", redacted: bool = False) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans`` of every whole text, in code points.

    ``base_spans`` are the pattern matches; ``spans`` adds what the field finds. The
    text is dropped, or replaced by its redacted form if ``redacted``. A null or
    empty text has no spans and stays as it is. Columns named like the results are
    replaced.
    """
    keep = docs.drop(text, "base_spans", "spans")
    body = free_name(keep, "_text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
        for pdf in batches:
            spans = [all_spans(x, shared.value) if x else ([], []) for x in pdf[body]]
            out = pdf.drop(columns=body).assign(base_spans=[named(b) for b, _ in spans],
                                                spans=[named(s) for _, s in spans])
            if redacted:
                out[text] = [redact(x, s) if s else x for x, (_, s) in zip(pdf[body], spans, strict=True)]
            yield out

    fields = [*keep.schema.fields, T.StructField("base_spans", SPAN_TYPE), T.StructField("spans", SPAN_TYPE)]
    if redacted:
        fields.append(T.StructField(text, T.StringType()))
    return docs.select(*keep.columns, F.col(text).alias(body)).mapInPandas(found, T.StructType(fields))
