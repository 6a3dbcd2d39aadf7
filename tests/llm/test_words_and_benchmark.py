"""Searches for benchmark text, spelling variants and phrases against plain Python, over small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fibremart.llm import collocations, contamination, spelling

ODD = [None, "", " .,", "Über-über ÜBER", "one", "one two three", "x" * 3000, "word " * 900]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_benchmark_text_is_found_and_removed(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(rng.choices(words, k=14))), (1, "One, TWO"), (2, "über"), (3, None), (4, "..."), (None, " ".join(rng.choices(words, k=12))),
             (10, " ".join(rng.choices(words, k=10)))]
    texts = ODD + [" ".join(rng.choices(words, k=30)) + "! " + rng.choice(items)[1].upper() + " é " if rng.random() < 0.7 else "clean w1 w2"
                   for _ in range(60) if (items := [i for i in items if i[1]])]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(3, ODD[3], "kept")], "doc_id long, text string, contamination string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    runs = defaultdict(set)
    for item, text in items:
        found = word.findall(_lower(text))
        size = min(10, len(found))
        for at in range(len(found) - size + 1) if size else ():
            runs[tuple(found[at : at + size])].add(item)

    def plain(text):
        found, hit, held = word.findall(_lower(text)), set(), set()
        for size in {len(r) for r in runs}:
            for at in range(len(found) - size + 1):
                if by := runs.get(tuple(found[at : at + size])):
                    hit.update(range(at, at + size))
                    held |= by
        return len(found), hit, sorted(str(i) for i in held if i is not None)

    for limit in (contamination.BLOCK_CHARS, 60):  # all items at once, and a few in each of several passes
        monkeypatch.setattr(contamination, "BLOCK_CHARS", limit)
        rows = contamination.find_benchmark_text(docs, benchmark, into="found").collect()
        assert len(rows) == len(texts) + 1
        for r in rows:
            n_words, hit, held = plain(r["text"])
            assert r["found"]["n_words"] == n_words and r["found"]["items"] == held and r["contamination"] == "kept"
            assert {w for s in r["found"]["spans"] for w in range(s["start_word"], s["end_word"])} == hit
            assert all(len(word.findall(_lower(r["text"][s["start"] : s["end"]]))) == s["end_word"] - s["start_word"] for s in r["found"]["spans"])
    clean = [r for r in contamination.drop_contaminated(docs, benchmark).collect()]
    assert sorted(r["doc_id"] for r in clean) == [i for i, t in enumerate(texts) if not plain(t)[1]]
    cut = contamination.cut_contaminated(docs, benchmark).collect()
    assert len(cut) == len(texts) + 1 and cut[0].asDict().keys() == {"doc_id", "text", "contamination"}
    assert all(r["text"] == texts[r["doc_id"]] for r in cut if not plain(texts[r["doc_id"]])[1])
    assert contamination.find_benchmark_text(docs.where("false"), benchmark).count() == 0
    nothing = contamination.contamination_report(contamination.find_benchmark_text(docs.select("doc_id", "text"), benchmark.where("false")))
    assert nothing.where("contaminated or n_hit <> 0 or n_items <> 0").count() == 0


@pytest.mark.parametrize("cell", [20_000, 2])
def test_spelling_variants_equal_a_plain_search(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    rng = random.Random(6)
    base = ["".join(rng.choices("abcdeé", k=rng.randint(4, 9))) for _ in range(60)]

    def slip(word):
        at, new = rng.randrange(len(word)), rng.choice("abÿ")
        return rng.choice([word[:at] + word[at + 1 :], word[:at] + new + word[at:], word[:at] + new + word[at + 1 :]])

    words = [w for b in base for v in {b, slip(b), slip(slip(b))} for w in [v] * rng.choice([1, 3, 3, 6, 12, 40])]
    rng.shuffle(words)
    texts = ODD + [" ".join(words[i : i + 50]).capitalize() for i in range(0, len(words), 50)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", _lower(t)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    others = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: o[0] if o and counts[o[0]] >= 2 * counts[w] else None for w, o in others.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n, len(others[w]), counts.get(form[w])) for w, n in counts.items()}
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert set(got) == want and len(got) == len(want) and any(form.values())
    assert spelling.spelling_variants(docs.where("false")).count() == 0


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(7)
    fixed = "terms and conditions of this service apply to all users"
    texts = [(None if i % 5 == 0 else "en", " ".join(rng.choices("a b c d E f.".split(), [9, 5, 4, 3, 2, 1], k=60)) + ". " + fixed) for i in range(40)]
    rows = [(i, t, lang, 1) for i, (lang, t) in enumerate([("en", t) for t in ODD] + texts + texts[:3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, size int")
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    want = []
    for lang, f in counts.items():
        inside = {q for p, n in f.items() if len(p) == 3 and n >= 10 for q in (p[:2], p[1:]) if 2 * n >= f[q]}
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= 10 and p not in inside:
                score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found), 1)]
    got = collocations.collocations(docs).collect()
    assert sorted(tuple(r)[:-1] for r in got) == sorted(want)
    assert {r["passage"] for r in got if r["phrase"] == "conditions of this"} == {fixed}
    assert collocations.collocations(docs.where("false")).count() == 0
