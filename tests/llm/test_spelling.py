"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from pricelift.llm import spelling
from tests.llm.rows import SCHEMA, odd_documents


def near(a, b):
    """Whether one letter added, left out or replaced turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio=10):
    form, out = {}, set()
    for w in counts:
        others = sorted((-counts[x], x) for x in counts if near(w, x))
        form[w] = (others[0][1] if others and -others[0][0] >= ratio * counts[w] else None, len(others))
    for w, n in counts.items():
        root = w
        while form[root][0]:
            root = form[root][0]
        out.add((w, form[w][0], root, n, form[w][1], counts.get(form[w][0])))
    return out


def made_up_words(rng, letters, sizes, n):
    out = {"".join(rng.choices(letters, k=rng.choice(sizes))): 1 for _ in range(n)}
    return {w: rng.choice([1, 2, 3, 25, 40, 400, 5000]) for w in out}


def test_variants_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    for counts in (made_up_words(rng, "aé", range(1, 9), 300), made_up_words(rng, "abcdefgh", (3, 4, 5), 500),
                   {"x" * 3000: 50, "x" * 2999: 4, "x" * 1500 + "y" + "x" * 1499: 1, "y" * 3000: 2}):
        words = spark.createDataFrame(list(counts.items()), "word string, n long")
        for part_words in (50_000, 3):
            found = spelling.spelling_variants(words, part_words=part_words).collect()
            assert len(found) == len(counts) and set(map(tuple, found)) == expected(counts)


def test_word_counts_of_odd_texts(spark):
    rows = odd_documents()
    found = spelling.count_words(spark.createDataFrame(rows, SCHEMA).repartition(4), min_chars=4)
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for r in rows
                     for w in re.findall("[A-Za-zÀ-ÿ]+", r[1] or ""))
    assert dict(map(tuple, found.collect())) == {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}


def test_no_words(spark):
    none = spelling.count_words(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and spelling.spelling_variants(none).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None, 3), ("abc", 1)], "word string, n long")).count() == 1


def test_acceptor_is_minimal():
    def states(s, seen):
        if s is not None and id(s) not in seen:
            seen.add(id(s))
            for x in s.values():
                states(x, seen)
        return len(seen)

    assert states(spelling.acceptor(sorted(["tap", "taps", "top", "tops"])), set()) == 5
