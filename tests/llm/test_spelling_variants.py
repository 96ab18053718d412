"""Near words, forms and roots against every one-edit neighbour."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from carestar.llm import spelling_variants as variants

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(word, alphabet):
    found = {word[:i] + word[i + 1 :] for i in range(len(word))}
    found |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in alphabet}
    found |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in alphabet}
    return found - {word}


def plain_variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in LETTERS.findall(t or ""))
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    alphabet = sorted({c for w in known for c in w})
    forms, near = {}, {}
    for word, n in known.items():
        others = [w for w in one_edit(word, alphabet) if w in known]
        near[word] = len(others)
        best = min(others, key=lambda w: (-known[w], w), default=None)
        forms[word] = best if best and known[best] >= 10 * n else None

    def root(word):
        while forms[word]:
            word = forms[word]
        return word

    return {(w, forms[w], root(w), n, near[w], known.get(forms[w])) for w, n in known.items()}


def made_up_texts():
    pick = random.Random(4)
    words = ["".join(pick.choice("abeéÀño") for _ in range(pick.choice([6, 7, 8, 9]))) for _ in range(50)]

    def typo(word):
        at = pick.randrange(len(word))
        return word[:at] + pick.choice(["", pick.choice("abZ") + word[at], "Z"]) + word[at + 1 :]

    texts = [" ".join(typo(w) if pick.random() < 0.2 else w for w in pick.choices(words, [1 / (i + 1) for i in range(50)], k=150)) for _ in range(60)]
    # Forms that lead on to other forms, words next to other characters, and very long ones.
    chain = "abcdefgh " * 2 + "abcdefgx " * 20 + "abcdefyx " * 200 + "abcdezyx " * 2000
    return [*texts, chain, None, "", " 12 ", "ß×aaaaaaaa÷1aaaaaaaa", "x" * 3000 + " " + "x" * 3000, "x" * 2999 + "-" + "X" * 2999]


@pytest.mark.parametrize(("symbols", "crowded", "group"), [(10, 500, 4 << 20), (2, 2, 999)])
def test_same_as_every_neighbour(spark, monkeypatch, symbols, crowded, group):
    monkeypatch.setattr(variants, "SYMBOLS", symbols)
    monkeypatch.setattr(variants, "CROWDED", crowded)
    monkeypatch.setattr(variants, "GROUP_BYTES", group)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, `a.b` int").repartition(3)
    expected = plain_variants(texts)
    assert ("abcdefgh", "abcdefgx", "abcdezyx", 2, 1, 20) in expected
    assert {tuple(row) for row in variants.spelling_variants(docs).collect()} == expected


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("short",)], "text string")
    assert variants.spelling_variants(docs).collect() == []
    assert variants.spelling_variants(docs.where("false")).collect() == []
