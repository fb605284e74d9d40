import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelkit.llm import collocations


def brute_force(texts, langs, min_count, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in zip(texts, langs):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in frequent.items():
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if not any(inside(q) and 100 * b >= 80 * a for q, b in frequent.items()):
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.mark.parametrize("shard_words", [7, 400, 10**6])
def test_equals_brute_force(spark, docs_of, shard_words):
    rnd = random.Random(shard_words)
    words = ["new", "New", "york", "city", "é", "É", "\x00", " x", "of", "the", "The", "a\x1cb", "😀"]
    text = lambda: "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(rnd.randint(0, 60)))
    texts = [None, "", " ", ".", "a b c d e " * 30, "x " * 50] + [text() for _ in range(80)] + ["in spite of the rain"] * 9
    langs = [rnd.choice(["en", "de", None]) for _ in texts]
    found = collocations.mine_collocations(spark, docs_of(texts, langs), min_count=6, top=40, shard_words=shard_words)
    rows = found.select("language", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, rows)) == brute_force(texts, langs, 6, 40)


def test_extensions(spark, docs_of):
    found = collocations.mine_collocations(spark, docs_of(["a b c. d b c. b c e. b c f. b c g. b c"] * 3), min_count=3).collect()
    row = {r["phrase"]: r for r in found}["b c"]
    assert (row["left_extensions"], row["right_extensions"], row["within"]) == (2, 3, 3)


def test_score_beyond_64_bits(spark):
    n = 6 * 10**15
    rows = [("en", "a", 1, n), ("en", "b", 1, n + 1), ("en", "a b", 2, n - 1)]
    found = collocations.score_phrases(spark.createDataFrame(rows, "language string, phrase string, size int, n long")).first()
    assert found["score"] == 2000000 * (n - 1) // (2 * n + 1)


def test_intervals_are_the_ngrams_of_the_text():
    ids = np.random.default_rng(1).integers(0, 5, 300).astype(np.int32)
    found = collocations.Intervals(collocations.word_index(ids, 4))
    for size in (2, 3, 4):
        grams = Counter(tuple(np.roll(ids, -i)[:size]) for i in range(len(ids)))
        assert dict(zip(zip(*found.words(found.starts, size)), found.counts)) == grams
        found.extend()


def test_empty_table(spark, docs_of):
    assert collocations.mine_collocations(spark, docs_of(["a"]).limit(0)).count() == 0
