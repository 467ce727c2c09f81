"""Tokens, source divergences and collocations against plain versions, on small tables made up for these tests."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece

from statewright.llm import divergence, phrases, pieces

DOCS = "doc_id long, text string, lang string, source string, n long, term string, ids int"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = "Sun sun rises over a quiet harbour: boats leave, for open water! and gulls follow them out é ßtraße 12 don't 漢字かな \t".split(" ")


def frame(spark, rows):
    data = [(i, text, lang, source, 7, "x", 1) for i, (text, lang, source) in enumerate(rows)]
    return spark.createDataFrame(data, DOCS).repartition(3) if data else spark.createDataFrame([], DOCS)


def rows(count=300, seed=5):
    rnd = random.Random(seed)
    out = [(" ".join(rnd.choices(WORDS, range(len(WORDS), 0, -1), k=rnd.randrange(0, 60))), rnd.choice(["en", "en", "de", None]), rnd.choice("aaab") if i % 9 else None) for i in range(count)]
    odd = ["", None, "  ", "...", "x" * 900, "漢字かな交じり文" * 40, "a\n\nb\r\x0bc", "ends with space ", "▁under ▁", "nul\x00byte 🙂🙂"]
    return out + [(t, "en", "odd") for t in odd] + [("1 2 3", "xx", "numbers"), ("4", "xx", "others")] + out[:20]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_tokens_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    given = rows()
    found = {r.doc_id: r for r in pieces.tokenize(frame(spark, given), MODEL).collect()}
    for i, (text, lang, _) in enumerate(given):
        ids = library.encode(text or "")
        assert (found[i].ids, found[i].n_tokens, found[i].decoded) == (ids, len(ids), library.decode(ids)), text
        assert found[i].agrees and found[i].lang == lang
    assert pieces.tokenize(frame(spark, []), MODEL).count() == 0


def test_the_best_pair_is_merged_first():
    with open(MODEL, "rb") as f:
        vocab = pieces.Vocabulary(f.read())
    vocab.ids = {p: i for i, p in enumerate(["a", "b", "c", "ab", "bc", "abc", "aa"])}
    for costs, want in (
        ({"bc": 1, "ab": 2, "aa": 2, "abc": 3}, [[5], [6, 3]]),  # bc first, then a + bc; of equals the leftmost
        ({"ab": 2, "bc": 3, "aa": 4, "abc": 9}, [[5], [6, 3]][:1] + [[6, 3]]),
    ):
        vocab.costs = costs
        vocab._number_pairs()
        assert vocab.merge_all(["abc", "aaab"]) == [vocab.merge("abc"), vocab.merge("aaab")] == want


def plain_audit(given, least, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in given:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}
        whole = sum((c for (other, _), c in groups.items() if other == lang), Counter())
        p, q = share(counts), share(whole)
        pairs = [(sum((p[t] - o[t]) ** 2 // o[t] for t in kept), s) for (x, s), c in groups.items() if x == lang and s != source for o in [share(c)]]
        terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if counts[t] and p[t] > q[t]]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(found[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [5, 200])
def test_source_divergence(spark, top):
    given = rows() + [("Donaudampfschifffahrt " * 3 + "ß" * 70, "de", f"s{i}") for i in range(4)]
    assert sorted(map(tuple, divergence.audit(frame(spark, given), 3, top).collect())) == plain_audit(given, 3, top)
    assert divergence.audit(frame(spark, []), 3, top).count() == 0


def test_shares_of_large_counts():
    import numpy as np

    counts, total = np.array([0, 7, 10**14]), np.array([10**15] * 3)
    assert divergence.shares(counts, total, 10**9).tolist() == [1 + 10**9 * (int(c) + 1) // (10**15 + 10**9) for c in counts]


def plain_collocations(given, least, top):
    count, total = defaultdict(Counter), Counter()
    for text, lang, _ in given:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            count[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, f in count.items():
        often = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = {p[i:j] for p, n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and n >= often[p[i:j]]}
        found = []
        for p, a in often.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("share,least,top", [(0.5, 8, 2000), (0.0, 8, 2000), (1.0, 20, 6)])
def test_collocations(spark, share, least, top):
    """Without a sample every phrase is found through the border, one word longer in each pass."""
    given = rows(900) + [("to be or not to be. once upon a time there was", "en", "a")] * 9
    want = plain_collocations(given, least, top)
    assert len(want) > 10 and any(len(r[2].split()) > 3 for r in want) or top == 6
    assert sorted(map(tuple, phrases.collocations(frame(spark, given), least, top, share).collect())) == want
    assert phrases.collocations(frame(spark, []), least).count() == 0
