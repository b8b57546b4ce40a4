"""Spelling variants: words one edit apart, grouped under their common form.

The vocabulary becomes a minimised acceptor, which is composed with a transducer for one
edit and with itself again; the word pairs that the result accepts are the near words.
One edit leaves either the first or the second half of a word as it was, so the work is
split by the states that this half leads to: each part holds the rest of the words only.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricelift.llm.common import store

# Lower-cases A-Z, keeps a-z and the letters from code point 192, and blanks everything else.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
HELD_WORDS = 100_000
PART = ("short", "left", "right")

State = dict  # symbol -> next state; the symbol "" marks the end of a word


def count_words(docs: DataFrame, text: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of every word with so many letters and occurrences in all texts.

    Words are runs of the letters A-Z, a-z and those between code points 192 and 255;
    only A-Z are lower-cased. Null and empty texts have none. Tasks add up their words first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()),
                                              pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for x in batch.column(0):
                words = (x.as_py() or "").encode("latin-1", "replace").translate(FOLD).split()
                held.update([w for w in words if len(w) >= min_chars])
                if len(held) > HELD_WORDS:
                    yield rows()
        yield rows()

    return (docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def acceptor(words: Iterable[str]) -> State:
    """The minimal deterministic acceptor of distinct words in ascending order."""
    known: dict[tuple, State] = {}
    path: list[State] = [{}]
    last = ""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:  # nothing can be added below any more: share equal states
            state = path.pop()
            same = known.setdefault(tuple((c, id(s)) for c, s in state.items()), state)
            path[-1][last[len(path) - 1]] = same

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        settle(shared)
        for c in word[shared:]:
            path[-1][c] = state = {}
            path.append(state)
        path[-1][""] = None
        last = word
    settle(0)
    return path[0]


def one_edit_pairs(a: State, b: State, grown: bool, to_end: bool = True) -> Iterator[tuple[str, str]]:
    """What the composition of two acceptors with a one-edit transducer accepts, each pair once.

    ``grown``: words of ``b`` have one letter more; otherwise one letter differs and ``a``
    and ``b`` are the same acceptor. The edit is placed at the first difference. Without
    ``to_end``, a letter added behind the last one does not count.
    """
    todo: list[tuple] = [(a, b, None, False, "")]  # states, trail of symbols, edit done, symbol barred next
    while todo:
        p, q, trail, edited, barred = todo.pop()
        for c in p.keys() & q.keys():
            if c == "":
                if edited:
                    first, second = [], []
                    while trail:
                        trail, x, y = trail
                        first.append(x)
                        second.append(y)
                    yield "".join(reversed(first)), "".join(reversed(second))
                    break
            elif c != barred:
                todo.append((p[c], q[c], (trail, c, c), edited, ""))
        if edited:
            continue
        for y, after in q.items():
            if y and grown:
                if not p.keys().isdisjoint(after) and (to_end or p.keys() != {""}):
                    todo.append((p, after, (trail, "", y), True, y))
            elif y:
                todo += [(s, after, (trail, x, y), True, "") for x, s in p.items()
                         if x and x < y and not s.keys().isdisjoint(after)]


def _parts(words: DataFrame) -> DataFrame:
    """Every word with either half of it fixed, for partners as long and for partners one letter shorter."""
    size = F.length("word")
    whole = words.select("n", F.col("word").alias("middle"), F.lit("").alias("left"), F.lit("").alias("right"),
                         F.explode(F.array(size, size - 1)).alias("short"))
    return _halved(whole.where("short > 0"))


def _halved(parts: DataFrame) -> DataFrame:
    """Parts split by the half of ``middle`` that an edit leaves as it was."""
    open_ = F.col("short") - F.length("left") - F.length("right")  # letters of the shorter partner's middle
    front = F.floor(open_ / 2).cast("int")
    back = F.length("middle") - (open_ - front)
    cut = lambda a, n: F.substr("middle", a, n)
    one = F.lit(1)
    sides = F.array(
        F.struct(F.concat("left", cut(one, front)).alias("left"), F.col("right").alias("right"),
                 cut(front + 1, F.length("middle")).alias("middle")),
        F.struct(F.col("left").alias("left"), F.concat(cut(back + 1, F.length("middle")), "right").alias("right"),
                 cut(one, back).alias("middle")))
    return parts.select("short", "n", F.explode(sides).alias("side")).select("short", "n", "side.*")


def near_words(words: DataFrame, part_words: int = 50_000) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (negative count, word) for every word with a near word.

    Near words differ by exactly one letter added, left out or replaced. Parts of more than
    ``part_words`` words are halved again until they fit or one letter is left open.
    """
    parts, done = _parts(words), None
    while True:
        parts = store(parts, "word-parts")
        large = (parts.groupBy(*PART).agg(F.count("*").alias("size"))
                 .where((F.col("size") > part_words) & (F.col("short") - F.length("left") - F.length("right") > 1))
                 .drop("size"))
        large = store(large, "large-word-parts")
        fitting = parts.join(large, [*PART], "left_anti") if (more := not large.isEmpty()) else parts
        done = fitting if done is None else done.unionByName(fitting)
        if not more:
            break
        parts = _halved(parts.join(large, [*PART], "left_semi"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in (*PART, "middle", "n")),
                                                strict=True))
        found: list[tuple] = []
        for (short, left, right), part in groupby(rows, lambda r: r[:3]):
            counts = {m: n for *_, m, n in part}
            if len(counts) > 1:
                found += _near_in_part(counts, short - len(left) - len(right), left, right)
            if len(found) > HELD_WORDS:
                yield _rows(found)
                found = []
        yield _rows(found)

    pairs = (done.repartition(*PART).sortWithinPartitions(*PART, "middle")
             .mapInArrow(search, "word string, n_near long, n long, near string"))
    return pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))


def _near_in_part(counts: dict[str, int], size: int, left: str, right: str) -> list[tuple[str, int, int, str]]:
    """For each word of a part with near words there: their number, and the best one with its count."""
    equal = acceptor(m for m in counts if len(m) == size)
    longer = acceptor(m for m in counts if len(m) > size)
    number: Counter = Counter()
    best: dict[str, tuple[int, str]] = defaultdict(lambda: (1, ""))
    for b, grown in ((equal, False), (longer, True)):
        for pair in one_edit_pairs(equal, b, grown, to_end=not right) if equal and b else ():
            for one, other in (pair, pair[::-1]):
                number[one] += 1
                best[one] = min(best[one], (-counts[other], other + right))
    return [(left + m + right, k, -best[m][0], left + best[m][1]) for m, k in number.items()]


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [(), (), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], ["word", "n_near", "n", "near"])


def spelling_variants(words: DataFrame, ratio: int = 10, part_words: int = 50_000) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every distinct word.

    ``words`` has distinct ``word`` values and their counts ``n``. A word's form is its near
    word with the largest count (ties: the smallest word), if that count is at least
    ``ratio`` (2 or more) times its own; ``root`` follows the forms to the last one. Without
    a form, ``form`` and ``form_n`` are null and ``root`` is the word. Rows without a word are left out.
    """
    words = store(words.where(F.col("word").isNotNull()).select("word", "n"), "words")
    formed = -F.col("best.n") >= ratio * F.col("n")
    rated = store(words.join(near_words(words, part_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, -F.col("best.n")).alias("form_n")), "rated-words")
    roots = rated.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # every pass doubles the steps that a root has followed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return rated.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
