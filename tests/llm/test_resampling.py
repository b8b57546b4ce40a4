"""Importance resampling and its radix sort against plain Python."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

from pricelift.llm import resampling
from pricelift.llm.radix import first_ranks
from tests.llm.rows import SCHEMA, odd_documents


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def features(text, longest):
    w = words(text)
    return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def expected(rows, target, longest, percent, min_words):
    corpus, wanted = (Counter(b for t in texts for b in features(t, longest))
                      for texts in ([r[1] for r in rows], target))
    size, s_all, t_all = 500, sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + size) / ((corpus[b] + 1) * (t_all + size))))
            for b in range(size)]
    out, able = [], []
    for i, (key, text, *_) in enumerate(rows):
        f = features(text, longest)
        weight = sum(gain[b] for b in f)
        noise = 0 if key is None else math.floor(-1000 * math.log(-math.log(
            (int(sha256(f"7:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32)))
        out.append([key, len(f), weight, weight + noise, None])
        if len(words(text)) >= min_words and key is not None:
            able.append((-weight - noise, key, i))
    for rank, (_, _, i) in enumerate(sorted(able)[:len(able) * percent // 100], 1):
        out[i][4] = rank
    return Counter(map(tuple, out))


def test_scores_and_ranks_equal_plain_python(spark):
    rows = [r for r in odd_documents(300) if r[0] != 7]  # a repeated key would make equal ranks arbitrary
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    target = ["The river stone light", "quiet MARKET walks über", None]
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent, least in ((1, 40, 20), (3, 100, 1)):
        gains = resampling.bucket_gains(*(resampling.bucket_counts(x, buckets=500, longest=longest)
                                          for x in (docs, goal)))
        found = resampling.resample(docs, gains, percent, longest=longest, min_words=least, seed=7)
        assert found.columns == ["doc_id", "shard", "_text", "n_features", "weight", "score", "rank"]
        assert (Counter(tuple(r) for r in found.drop("shard", "_text").collect())
                == expected(rows, target, longest, percent, least))


def test_no_documents_and_nothing_to_draw(spark):
    gains = resampling.bucket_gains(*[resampling.bucket_counts(spark.createDataFrame([], SCHEMA))] * 2)
    assert not gains.any()
    assert resampling.resample(spark.createDataFrame([], SCHEMA), gains).count() == 0
    few = spark.createDataFrame([(1, "a b c", None, None, None)], SCHEMA)
    assert [r["rank"] for r in resampling.resample(few, gains).collect()] == [None]


def test_ranks_of_extreme_and_equal_keys(spark):
    rng = random.Random(3)
    edge = [-2 ** 63, 2 ** 63 - 1, 0, -1, 1]
    rows = [(i % 3, i // 3, rng.choice(edge), rng.choice(edge + [rng.randrange(-10 ** 12, 10 ** 12)]))
            for i in range(600)]
    frame = spark.createDataFrame(rows, "block long, at long, a long, b long")
    order = sorted((-a, b) for _, _, a, b in rows)
    for top in (1, 250, 600, 1000):
        found = {(r.block, r.at): r["rank"] for r in first_ranks(frame, [("a", True), ("b", False)], top).collect()}
        assert sorted(found.values()) == list(range(1, min(top, 600) + 1))
        assert all((-a, b) == order[found[p, q] - 1] for p, q, a, b in rows if (p, q) in found)
