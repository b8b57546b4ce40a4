"""Operators on texts, against plain Python over small odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from pricelift.llm import byte_bpe, packing, pii, quality, sharding, simhash, suffixes, token_counts, toxicity
from pricelift.llm.word_tokens import WordIds
from tests.llm.rows import SCHEMA, odd_documents, sentence, tokenizer_path


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_text(frame, docs, *columns):
    """(key, text) of every row beside its result, where the operator keeps the extra columns."""
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, r.text)
    return [(r.doc_id, texts[r.doc_id], tuple(r[c] for c in columns)) for r in frame.collect()]


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        rules = f.read()
    library = Tokenizer.from_str(rules)
    for size in (3, 1000):
        rows = by_text(token_counts.count_tokens(docs, rules, frequent=size), docs, "n_tokens", "shard")
        assert len(rows) == docs.count()
        for _, text, (n, extra) in rows:
            assert n == len(library.encode(text or "", add_special_tokens=False).ids) and extra in ("kept", None)
    assert token_counts.count_tokens(empty, rules).count() == 0


def test_bpe_ids_equal_the_library_and_decode_to_the_text(docs, empty):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = by_text(byte_bpe.encode_documents(docs, ranks, frequent=5, with_ids=True), docs, "ids", "decoded_sha256")
    assert len(rows) == docs.count()
    for _, text, (ids, digest) in rows:
        assert ids == library.encode_ordinary(text or "")
        assert digest == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(empty, ranks).count() == 0


def test_words_are_merged_alike_together_and_alone(monkeypatch):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    library, merges, rng = tiktoken.Encoding("test", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}), byte_bpe.Merges(ranks), random.Random(3)
    words = ["".join(rng.choice("aaab ceinthé\n") for _ in range(rng.randint(1, 400))) for _ in range(200)]
    expected = [library.encode_ordinary(w) for w in words]
    for longest in (0, 200, 5000):  # all alone, some, all together
        monkeypatch.setattr(byte_bpe, "LONG_WORD", longest)
        ids, sizes = merges.encode([w.encode() for w in words])
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_pieces_hold_every_token_once_and_sequences_keep_their_limits(docs, empty):
    import numpy as np
    from tokenizers import Tokenizer

    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        rules = f.read()
    library = Tokenizer.from_str(rules)
    once = docs.dropDuplicates(["doc_id"])
    pieces = packing.token_pieces(once, rules, full=64, part=32)
    packed = packing.pack(pieces, max_tokens=64, max_segments=3, group=50)
    texts = {r.doc_id: r.text for r in once.collect()}
    total, places = Counter(), {}
    for r in packed.collect():
        ids = np.array(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert len(ids) == r.doc_tokens
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        total[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert total == {k: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in texts.items()}
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64 and len(spans) <= 3
    assert packing.pack(packing.token_pieces(empty, rules)).count() == 0


def test_word_part_ids_equal_the_library_on_odd_texts():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        ids = WordIds(f.read())
    rng = random.Random(1)
    signs = "abSTdM'’ \n\t\x0b\x1c\x85\xa0.,!19²½ªµºß×÷éÀÿŸñ\u0301ΣσſİK中文🙂\xad\x00\x7f-_"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(5000)]  # random signs made for the test
    texts += ["", "a<|endoftext|>b", "<|ENDOFTEXT|>", "I'LL don'T ''s 's' x's"]
    texts += [f"x{chr(i)}y {chr(i)}z a{chr(i)}" for i in range(256)]
    expected = [b"".join(i.to_bytes(4, "little") for i in e.ids)
                for e in ids.library.encode_batch(texts, add_special_tokens=False)]
    found = [x for at in range(0, len(texts), 500) for x in ids(texts[at:at + 500])]
    assert found == expected


def test_loss_tokens_limit_a_sequence(spark):
    rows = spark.createDataFrame([(i, 10, 8) for i in range(40)], "id long, length long, loss long")
    packed = packing.pack(rows, loss_tokens="loss", max_tokens=100, max_loss_tokens=20).groupBy("sequence_id").count()
    assert [r["count"] for r in packed.collect()] == [2] * 20


def test_an_example_larger_than_a_sequence_is_an_error(spark):
    with pytest.raises(Exception, match="larger than a whole sequence"):
        packing.pack(spark.createDataFrame([(1, 5000)], "id long, length long")).collect()


def test_shards_are_contiguous_balanced_and_numbered(docs, spark, empty):
    sized = docs.selectExpr("doc_id", "coalesce(octet_length(text), 0) + 8 as size", "shard")
    rows = sharding.contiguous_shards(sized, 5).collect()
    assert len(rows) == docs.count()
    rows.sort(key=lambda r: (r.shard, r.slot))
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys)
    sizes, largest = Counter(), max(r["size"] for r in rows)
    for k in range(5):
        own = [r for r in rows if r.shard == k]
        assert [r.slot for r in own] == list(range(len(own)))
        sizes[k] = sum(r["size"] for r in own)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert sharding.contiguous_shards(empty.selectExpr("doc_id", "1L as size"), 5).count() == 0
    one_key = spark.createDataFrame([(7, 10)] * 100, "doc_id long, size long")
    assert sorted(r["count"] for r in sharding.contiguous_shards(one_key, 4).groupBy("shard").count().collect()) == [25] * 4


def test_quality_counts_equal_plain_python(docs, empty):
    import numpy as np

    rows = by_text(quality.quality_rules(docs, np.zeros(64)), docs, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                   "n_repeat_words", "base_failed", "kept")
    assert len(rows) == docs.count()
    for _, text, got in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert got == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                       len(lines) - len(set(lines)), len(covered), failed, not failed)
    assert quality.quality_rules(empty, np.zeros(64)).count() == 0


def test_quality_keeps_what_resembles_trusted_text(spark):
    import random

    rng = random.Random(4)
    good = [(i, " ".join(sentence(rng) for _ in range(4))) for i in range(60)]
    junk = [(100 + i, " | ".join(sentence(rng).upper() + "!!" for _ in range(4)).replace(" ", " | ")) for i in range(20)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)] + [(None,)], "doc_id long")
    rows = quality.quality_rules(docs, quality.ngram_weights(docs, trusted)).collect()
    assert all(r.kept == (r.doc_id < 100) for r in rows)


def _simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints_and_groups_equal_brute_force(docs, empty):
    rows = by_text(simhash.near_duplicates(docs), docs, "simhash", "component_id")
    prints = {}
    for key, text, (value, _) in rows:
        assert value % (1 << 64) == _simhash(text)
        prints.setdefault(key, _simhash(text))
    group = {k: {k} for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    for key, _, (_, component) in rows:
        assert component == min(k for k in group[key] if k is not None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({min(k for k in g if k is not None) for g in group.values()})
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2])
def test_long_postings_lose_no_link(spark, monkeypatch, max_bits):
    import random

    rng = random.Random(3)
    seeds = [rng.getrandbits(63) for _ in range(4)]
    values = sorted({s ^ (1 << rng.randrange(63)) ^ (rng.random() < 0.5) * (1 << rng.randrange(63))
                     for s in seeds for _ in range(60)})
    monkeypatch.setattr(simhash, "LONG_POSTING", 3)
    prints = spark.createDataFrame([(v,) for v in values], "simhash long")
    found = simhash.duplicate_groups(prints.selectExpr("simhash", "simhash as id"), "id", max_bits).collect()
    top = {v: v for v in values}
    for _ in range(8):
        for v in values:
            top[v] = min(top[w] for w in values if (v ^ w).bit_count() <= max_bits)
    assert {r.id: r.component_id for r in found} == top


def test_repeats_are_removed_as_brute_force_does(docs, empty, monkeypatch):
    frame = suffixes.remove_repeats(docs, keep_text=True)
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for key, data in texts:
        order = float("inf") if key is None else key
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(first.get(data[i:i + 50], order), order)
    expected = Counter()
    for key, data in texts:
        gone = set()
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < (float("inf") if key is None else key):
                gone |= set(range(i, i + 50))
        rest = bytes(b for i, b in enumerate(data) if i not in gone)
        expected[key, len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(rest).hexdigest()] += 1
    rows = frame.collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == expected
    assert sum(r.n_removed for r in rows) > 0
    assert all(r.text is None or r.n_removed or len(r.text.encode()) == r.n_bytes for r in rows)
    assert suffixes.remove_repeats(empty).count() == 0


def test_toxic_sentences_are_learned_from_document_labels(spark):
    import random

    rng = random.Random(5)
    rows = []
    for i in range(300):
        lines = [sentence(rng) for _ in range(rng.randint(2, 9))]
        if i % 3 == 0:
            lines[rng.randrange(len(lines))] = f"You are a grumblefink{rng.choice(['s', 'er', ''])} today."
        rows.append((i, " ".join(lines)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels).toPandas())
    for r in toxicity.score_toxicity(docs, model, keep_text=True).collect():
        toxic = r.doc_id < 900 and r.doc_id % 3 == 0
        assert (r.score >= 0.5) == toxic
        assert len(r.offending) == toxic
        assert all("grumblefink" in r.text[s.start:s.end] for s in r.offending)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    assert toxicity.fit(toxicity.labelled_sample(docs, labels.limit(0)).toPandas()).weights == {}


# Invented contact data.
PERSONAL = ["Write to ann.b@mail.example.com, or call +1 (555) 010-2345 now.", "Server 10.20.30.40 answers, 999.1.1.1 does not.",
            "Card 4111 1111 1111 1111 was used.", "version 1.2.3 of 2024 cost 12.50", "call +1 (555) 010-2345 4111111111111111 or write"]


def test_personal_data_patterns_and_field(spark):
    # Two entities in a row defeat the patterns; the field separates them.
    texts = PERSONAL * 12 + ["Pay 4111111111111111 by noon.", "Ring +44 20 7946 0958 later."] * 12
    model = pii.fit_field(texts)
    base, spans = pii.all_spans(PERSONAL[4], model)
    assert base == []
    assert [(k, PERSONAL[4][a:b]) for k, a, b in spans] == [("card", "4111111111111111"), ("phone", "+1 (555) 010-2345")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*PERSONAL, None, "", "1" * 5000, "a" * 50000 + " @ 1"])],
                                 "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in pii.find_personal_data(docs, model, redacted=True).collect()}
    assert rows[0].text == "Write to [EMAIL], or call [PHONE] now."
    assert rows[1].text == "Server [IP] answers, 999.1.1.1 does not."
    assert rows[2].text == "Card [CARD] was used."
    assert rows[3].text == PERSONAL[3]
    assert rows[5].text is None and rows[6].text == "" and len(rows) == 9
    assert pii.find_personal_data(docs.limit(0), model).count() == 0


def test_entities_in_long_runs_of_numbers_stay_whole():
    field = pii.SpanField({("phone", "words=3"): 1.0})
    text = " ".join(str(i) for i in range(1200))
    assert [text[a:b].split() for _, a, b in field.decode(text)] == [
        [str(i), str(i + 1), str(i + 2)] for i in range(0, 1200, 3)]


def test_enough_texts_with_digits_are_found_where_they_are_rare(spark):
    rows = [(f"word {i}" if i % 20 == 0 else "only words " + "x" * (i % 50),) for i in range(4000)]
    docs = spark.createDataFrame(rows + [("copy 1",)] * 4000, "text string")
    texts = pii.sample_texts(docs, rows=50)
    assert len(set(texts)) == len(texts) == 50 and all(re.search("[0-9]", t) for t in texts)


def test_sentences_that_follow_a_stop_without_a_blank_are_scored(spark):
    model = toxicity.SentenceModel({"vile": 4.0}, -2.0)
    texts = ["fine.vile people", "fine. vile people", "fine!vile", "fine people", None, "", "vile" * 20 + " x"]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    rows = {r.doc_id: r for r in found.collect()}
    assert [round(rows[i].score, 2) for i in range(7)] == [0.88, 0.88, 0.88, 0, 0, 0, 0]
    assert [(s.start, s.end) for s in rows[0].offending] == [(5, 16)]


def test_short_pieces_fill_their_sequences(spark):
    pieces = spark.range(20_000).selectExpr("id AS doc_id", "5 + id % 16 AS length")
    packed = packing.pack(pieces).groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in packed) / (2048 * len(packed)) > 0.95
