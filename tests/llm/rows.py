"""Small tables for the training-data tests. All texts are made up for the tests."""

import os
import random

import pytest

WORDS = "the river stone light over under small green house walks sings often never quiet market".split()


def sentence(rng, n=12):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed"]) for _ in range(n)).capitalize() + "."


def odd_documents(n=60, seed=1):
    """Rows with null, empty, blank, long, repeated and near-equal texts, a null key and clashing columns."""
    rng = random.Random(seed)
    texts = [" ".join(sentence(rng) for _ in range(rng.randint(1, 8))) for _ in range(n)]
    texts += [None, "", "   \n\t ", "a", "two words", texts[0], texts[0], texts[1] + " End.", texts[2].replace("the", "a"),
              texts[3] + "\n" + texts[4], "x" * 3000, "ab " * 2000, "Ünïcode ß 漢字 and\x1fseparators\xa0here  twice <|endoftext|> done",
              "It's 12,5% of  3 'll don't\r\n\r\n  end ", "\n".join(["same line here"] * 9)]
    rows = [(i, t, "kept", 1.5, "x") for i, t in enumerate(texts)]
    return rows + [(None, texts[5], None, None, None), rows[7]]


SCHEMA = "doc_id long, text string, shard string, score double, _text string"


def tokenizer_path(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, name)
