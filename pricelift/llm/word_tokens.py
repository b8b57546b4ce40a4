"""Token ids of whole texts through a cache of their words.

A tokenizer that never joins text across the start of a white-space run gives the
same ids for a text as for its words one by one. Words repeat, so most are looked
up and only new ones are encoded, by the tokenizer library itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as Unicode defines it; Python's own \s also holds U+001C to U+001F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE_LED_WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACE_BEFORE_SPACE = re.compile(f"[{SPACE}] ")
BARE_WORDS = re.compile(f"[^{SPACE}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")

_TOKENIZERS: dict = {}


def tokenizer(definition: str):
    """The tokenizer a JSON text defines, built once in each worker process."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        _TOKENIZERS[key] = Tokenizer.from_str(definition)
    return _TOKENIZERS[key]


def space_led_words(text: str) -> list[str]:
    """``text`` cut before every white-space run; joined together it is ``text`` again."""
    if SPACE_BEFORE_SPACE.search(text):
        return SPACE_LED_WORDS.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + w for w in rest]] if first else [" " + w for w in rest]


def bare_words(text: str) -> list[str]:
    """The words of ``text`` without white space."""
    return BARE_WORDS.findall(text) if SEPARATORS.search(text) else text.split()


class WordCache:
    """What ``encode`` returns for each word, for up to ``capacity`` words.

    ``known`` holds entries that stay. A full cache starts afresh, which costs
    time and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], known: dict | None = None,
                 capacity: int = 400_000):
        self.encode, self.known, self.capacity = encode, known or {}, capacity
        self.seen = dict(self.known)

    def __call__(self, words: list[str]) -> list:
        found = list(map(self.seen.get, words))
        if None in found:
            if len(self.seen) > self.capacity + len(self.known):
                self.seen = dict(self.known)
            new = [w for w in dict.fromkeys(words) if w not in self.seen]
            fresh = dict(zip(new, self.encode(new), strict=True))
            self.seen.update(fresh)
            found = [fresh[w] if x is None and w in fresh else self.seen[w] if x is None else x
                     for x, w in zip(found, words, strict=True)]
        return found


def distinct_words(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """The different words of an array, and the place of each word among them."""
    coded = words.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


def sums_between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of the runs of ``values`` that end before each of ``ends``."""
    return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)


class Runs:
    """Many short runs of token ids in one array."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = ids, np.asarray(lengths, "int64")
        self.starts = np.cumsum(self.lengths) - self.lengths

    def joined(self, order: np.ndarray) -> Runs:
        """The runs in another order, with repeats."""
        n = self.lengths[order]
        shift = self.starts[order] - (np.cumsum(n) - n)
        return Runs(self.ids[np.repeat(shift, n) + np.arange(n.sum())], n)


class WordIds:
    """Token ids of whole texts, as little-endian 32-bit numbers, for a tokenizer with word ends.

    Such a tokenizer ignores white space and case, takes letters, single digits and other
    characters apart, and closes each part with a token that ends in ``</w>``. Texts
    share words, and words share parts: each part of many texts is encoded once, in a line
    with others that is cut after every closing token. Words beyond Latin-1 and those that
    may hold a special string are encoded whole. Nothing is kept between calls.
    """

    PARTS = re.compile("\n|'(?:s|t|re|ve|m|ll|d)|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\na-z0-9ªµºß-öø-ÿ²³¹¼-¾]+")

    def __init__(self, definition: str):
        self.library = tokenizer(definition)
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __call__(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text. Pass many texts at a time, as far as memory allows."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        if pc.any(pc.match_substring_regex(texts, SEPARATORS.pattern)).as_py():
            split = pa.array([bare_words(x) for x in texts.to_pylist()], pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        words, order = distinct_words(split.flatten())
        found = self._words(words).joined(order)
        ends = np.cumsum(sums_between(found.lengths, split.offsets.to_numpy()[1:] - split.offsets[0].as_py()))
        return [x.tobytes() for x in np.split(found.ids, ends[:-1])] if len(texts) else []

    def _words(self, words: list[str]) -> Runs:
        whole = [i for i, w in enumerate(words) if "<|" in w or not w.isascii() and max(w) > "ÿ"]
        apart = set(whole)
        plain = [i for i in range(len(words)) if i not in apart] if whole else range(len(words))
        parts = self.PARTS.findall("\n".join([words[i] for i in plain] if whole else words).lower() + "\n") if plain else []
        names, order = distinct_words(pa.array(parts, pa.string()))
        encoded = self._parts(names).joined(order)
        ends = np.flatnonzero(order == names.index("\n")) + 1 if plain else np.zeros(0, int)
        single = [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(
            [words[i] for i in whole], add_special_tokens=False)]
        both = Runs(np.concatenate([encoded.ids, *single]),
                    np.append(sums_between(encoded.lengths, ends), [len(x) for x in single]))
        return both.joined(np.argsort([*plain, *whole])) if whole else both

    def _parts(self, parts: list[str]) -> Runs:
        """The ids of every part; the line break between words has none."""
        ids, lengths = [np.zeros(0, "<u4")], np.zeros(len(parts), "int64")
        real = [i for i, p in enumerate(parts) if p != "\n"]
        for at in range(0, len(real), 500):  # longer lines take the library longer
            some = real[at:at + 500]
            line = np.array(self.library.encode_batch_fast([" ".join([parts[i] for i in some])],
                                                           add_special_tokens=False)[0].ids, "<u4")
            lengths[some] = np.diff(np.flatnonzero(self.closing[line]) + 1, prepend=0)
            ids.append(line)
        return Runs(np.concatenate(ids), lengths)
