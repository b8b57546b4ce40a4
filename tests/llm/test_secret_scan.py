"""Secret spans against Python's regular expressions, and held-out accuracy of the character models.

All credentials in these tests are made up.
"""

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from pricelift.llm import secret_scan
from tests.llm.rows import SCHEMA, odd_documents

SYLLABLES = "ne ver qui et mar ket stone green ri light house walks of ten un der small sing the ly ing er".split()
PATTERNS = {
    "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A,
               lambda m: len(m[1]) >= 6),
    "access": ("AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", 0, lambda m: len(m[0]) >= 24),
}


def base_spans(text):
    order = list(PATTERNS)
    return sorted(((m.start(), k, m.end()) for k, (p, flags, good) in PATTERNS.items()
                   for m in re.finditer(p, text or "", flags) if good(m)), key=lambda s: (s[0], order.index(s[1])))


def made_up_texts(n=1500):
    rng = random.Random(11)
    bits = ["token", "Secret", "API_KEY", "apikey", "password", "=", ":", " = ", '"', "'", " ", "\n", "abc", "AKIA",
            "AKIA" + "X7" * 8, "0123456789abcdef" * 2, "f" * 23, "ß漢😀", "abc12", "Zz9/+x", ".", "-", "é"]
    return ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(n)]


@pytest.fixture(scope="module")
def ratios(spark):
    rng = random.Random(2)  # made-up words of syllables beside the odd texts
    more = [" ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(60)) for _ in range(40)]
    texts = [t for _, t, *_ in odd_documents()] + more
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return secret_scan.fit_models(secret_scan.labelled_strings(docs))


def test_pattern_spans_equal_python(spark, ratios):
    texts = made_up_texts() + [None, "", "password=abcdef " * 1201 + "end", "token = 'q" + "7" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = secret_scan.find_secrets(docs, ratios).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [tuple(s) for s in r.base_spans] == base_spans(texts[r.doc_id])
        assert set(r.base_spans) <= set(r.spans)


def test_models_tell_unseen_random_strings_from_identifiers(spark, ratios):
    random_strings = [base64.b64encode(hashlib.sha256(f"unseen {i}".encode()).digest()).decode()[:24 + i % 16]
                      for i in range(300)]
    ordinary = ["neverQuietMarketStone", "green_river_light_house", "walks/often/under/stones", "MARKETHOUSERIVERLIGHT",
                "-" * 40, "underlightstonehousewalks", "small-green-stones-often"]
    rows = [(v, True) for v in random_strings] + [(v, False) for v in ordinary]
    scored = spark.createDataFrame(rows, "value string, secret boolean").withColumn(
        "flagged", secret_scan.randomness(F.col("value"), ratios) >= 1.5)
    assert scored.where("secret and flagged").count() >= 270  # nine in ten, from a small training set
    assert scored.where("not secret and flagged").count() == 0


def test_models_add_spans_that_no_pattern_finds(spark, ratios):
    key = "wJq7rXUtnFZMI4K7MDdNGkbPxRfiQ9Yz"
    text = f"Über 😀 the key {key} lies under the market, 漢 {key}."
    r = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratios).first()
    assert [text[s.start:s.end] for s in r.spans] == [key, key] and r.base_spans == []


def test_odd_rows(spark, ratios):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    found = secret_scan.find_secrets(docs, ratios)
    assert found.count() == docs.count() and found.columns == ["doc_id", "shard", "score", "_text", "base_spans", "spans"]
    assert secret_scan.find_secrets(docs.limit(0), ratios).count() == 0
    assert not secret_scan.fit_models(secret_scan.labelled_strings(docs.limit(0))).any()
