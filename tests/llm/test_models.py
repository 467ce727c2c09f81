"""The trained models, through their queries, against plain versions over small made-up tables."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from statewright.llm import langid, quality, queries, toxicity
from statewright.llm.text import NOT_ALNUM, text_bytes, words

SPEECH = {"aa": "lomi ratu penga sol", "bb": "zwerg kraft Übung mit", "cc": "queso año per là"}


def documents(seed=2, count=160):
    """Made-up texts in three invented languages, with odd rows between them."""
    rnd = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rnd.choice(list(SPEECH))
        other = rnd.choice(list(SPEECH))
        said = [rnd.choice(SPEECH[lang if rnd.random() < 0.8 else other].split()) for _ in range(rnd.choice([1, 3, 20, 80]))]
        rows.append((i, " ".join(said), lang if i % 7 else None))
    odd = [None, "", " \t\n", "!! 12", "é", "A", "ratu\x0bRATU  sol", "unseen words only", "ab"]
    return rows + [(count + i, text, "aa") for i, text in enumerate(odd)]


def folder_with(spark, scratch_dir, **tables):
    for name, (rows, kind) in tables.items():
        spark.createDataFrame(rows, kind).repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def apart(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def cuts(counts):
    """Discounts of modified Kneser-Ney smoothing for counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (sum(c == n for c in counts) for n in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return [0, 0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [0] + [min(max(d, 0.05), top) for d, top in zip(found, (0.95, 1.95, 2.95))]


def test_language_codes_decode_as_counted(spark, scratch_dir):
    rows = documents()
    folder = folder_with(spark, scratch_dir, documents=(rows, "doc_id long, text string, lang string"))

    def buckets(text):
        shown = [b | 0x20 if chr(b).isalpha() and b < 128 else b if b >= 128 else 0x20 for b in (text or "").encode()]
        shown = [0x20, 0x20] + shown
        return [((c | b << 8 | a << 16) * 2654435761 % 2**32) >> 16 for a, b, c in zip(shown, shown[1:], shown[2:])]

    seen = {name: Counter() for name in SPEECH}
    for doc_id, text, lang in rows:
        if lang and not apart(doc_id, 4, 2):
            seen[lang].update(buckets(text))
    size = langid.BUCKETS
    total = {name: sum(c.values()) + 0.1 * size for name, c in seen.items()}
    share = lambda name, b: (seen[name][b] + 0.1) / total[name]
    code = {name: langid.codewords(3)[i] for i, name in enumerate(sorted(SPEECH))}
    mean = lambda bit, side, b: np.mean([share(n, b) for n in SPEECH if code[n][bit] == side])
    used = sorted({b for _, text, _ in rows for b in buckets(text)} | set().union(*seen.values()))
    odds = [{b: math.log(mean(bit, 1, b) / mean(bit, -1, b)) for b in used} for bit in range(3)]
    rest = next(b for b in range(size) if b not in odds[0])
    other = [math.log(mean(bit, 1, rest) / mean(bit, -1, rest)) for bit in range(3)]
    weight = {}
    for name in SPEECH:
        sums = [sum(share(name, b) * odds[bit][b] for b in used) + (size - len(used)) * share(name, rest) * other[bit] for bit in range(3)]
        sums = [max(code[name][bit] * s, 0.01) for bit, s in enumerate(sums)]
        weight[name] = [s / sum(sums) for s in sums]
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        r = found[doc_id]
        assert r.held_out == apart(doc_id, 4, 2)
        if not any(c.isalpha() for c in text or ""):
            assert (r.lang_pred, r.score) == ("und", 0)
            continue
        own = buckets(text)
        votes = [sum(odds[bit][b] for b in own) / math.sqrt(len(own)) for bit in range(3)]
        loss = {n: sum(w * math.log1p(math.exp(-v * c)) for w, v, c in zip(weight[n], votes, code[n])) for n in SPEECH}
        chance = {n: math.exp(-x) for n, x in loss.items()}
        assert r.score == pytest.approx(max(chance.values()) / sum(chance.values()), rel=1e-3)
        assert r.lang_pred == max(chance, key=chance.get)


def test_trigram_scores_equal_a_plain_model(spark, scratch_dir):
    rows = documents(3)
    folder = folder_with(spark, scratch_dir, documents=(rows, "doc_id long, text string, lang string"))
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + ["</s>"]
    one, two, three = Counter(), Counter(), Counter()
    for doc_id, text, _ in rows:
        if not apart(doc_id, 7, 2):
            own = split(text)
            one.update(own)
            two.update(zip(["</s>"] + own, own))
            three.update(zip(["</s>"] + own, own, own[1:]))
    n, v = sum(one.values()), len(one)
    contexts = Counter(word for _, word in two)
    followers = defaultdict(list)
    for (first, _), c in two.items():
        followers[first].append(c)
    high, low = cuts(two.values()), cuts(contexts.values())
    freed = sum(low[min(c, 3)] for c in contexts.values()) / len(two)

    after = defaultdict(dict)  # only trigrams seen twice or more have a say
    for (a, b, word), c in three.items():
        if c > 1:
            after[a, b][word] = c
    top = cuts(three.values())

    def chance(first, word, earlier=None):
        own, base, times = after.get((earlier, first)), pair_chance(first, word), two[earlier, first]
        if not own:
            return base
        kept = {w: c - top[min(c, 3)] for w, c in own.items()}
        return (kept.get(word, 0) + (times - sum(kept.values())) * base) / times

    def pair_chance(first, word):
        base = (contexts[word] - low[min(contexts[word], 3)]) / len(two) if word in one else freed
        if first not in one:
            return base
        left = sum(high[min(c, 3)] for c in followers[first]) / one[first]
        return (two[first, word] - high[min(two[first, word], 3)]) / one[first] + left * base

    for first in [*one, "unseen"]:
        for earlier in [None, *one]:
            if first != "</s>" or earlier is None:
                assert sum(chance(first, word, earlier) for word in [*one, "unseen too"]) == pytest.approx(1)
    assert len(after) > 20
    found = {r.doc_id: r for r in queries.language_model_scores(spark, folder).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        own, r = split(text), found[doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (apart(doc_id, 7, 2), len(own), sum(w in one for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((one[w] + 1) / (n + v + 1)) for w in own))
        assert r.score == pytest.approx(sum(math.log10(chance(b, c, a)) for a, b, c in zip([None, "</s>"] + own, ["</s>"] + own, own)), rel=1e-5)


def test_perplexity_equals_a_plain_character_model(spark, scratch_dir):
    rows = documents(4)
    labels = [(i, int(i % 5 > 0)) for i, _, _ in rows]
    folder = folder_with(
        spark, scratch_dir, documents=(rows, "doc_id long, text string, lang string"), labels=(labels, "doc_id long, quality int")
    )
    ids = spark.createDataFrame([(i,) for i, good in labels if good], "doc_id long").where(quality.for_training("doc_id"))
    chosen = {r.doc_id for r in ids.collect()}
    texts = [(text or "").encode() for i, text, _ in rows if i in chosen]
    common = sorted(Counter(b"".join(texts)).items(), key=lambda x: (-x[1], x[0]))[: quality.CLASSES - 1]
    number = {b: i for i, (b, _) in enumerate(common)}
    shown = lambda text: [number.get(b, quality.CLASSES - 1) for b in b"\n\n\n" + text]
    runs = lambda text: zip(*(shown(text)[k:] for k in range(4)))
    tables = [Counter(run for text in texts for run in runs(text))]
    for _ in range(3):  # lower orders count in how many different contexts a run occurs
        tables.append(Counter(run[1:] for run in tables[-1]))
    levels = []
    for table in tables:
        followers = defaultdict(list)
        for run, c in table.items():
            followers[run[:-1]].append(c)
        levels.append((table, followers, cuts(table.values())))

    def chance(run, level=0):
        if level == 4:
            return 1 / quality.CLASSES
        table, followers, cut = levels[level]
        own, base = followers.get(run[:-1]), chance(run[1:], level + 1)
        if not own:
            return base
        return (table[run] - cut[min(table[run], 3)] + sum(cut[min(c, 3)] for c in own) * base) / sum(own)

    found = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        own = [chance(run) for run in runs((text or "").encode())]
        want = 10 ** (-sum(map(math.log10, own)) / len(own)) if own else 1
        assert found[doc_id].perplexity == pytest.approx(want, rel=1e-4)
        assert own or found[doc_id].rejected


def test_toxicity_equals_a_plain_network(spark):
    rnd = random.Random(5)
    clean, bad = "we walk home at dusk and talk of rain".split(), "vile scum".split()  # made-up abuse
    texts = [" ".join(rnd.choice(clean) for _ in range(rnd.choice([3, 30, 32, 33, 90]))) for _ in range(120)]
    toxic = np.array([i % 2 for i in range(120)])
    texts = [t + " " + " ".join(bad) if y else t for t, y in zip(texts, toxic)]
    model = toxicity.fit(texts, toxic, updates=60)
    p = {k: x.astype(float) for k, x in model.parameters.items()}
    sigmoid = lambda x: 1 / (1 + np.exp(-x))

    def embedded(word):
        code = words(*text_bytes(pa.array([word])), NOT_ALNUM).hashes[0]
        known = np.flatnonzero(model.vocabulary == code)
        letters = [0, *(b | 0x20 for b in word.encode()), 0]
        keys = [(b << 16 | a << 8 | c) * 2654435761 % 2**32 >> 20 for a, b, c in zip(letters, letters[1:], letters[2:])]
        return p["words"][known[0] + 1 if len(known) else 0] + np.mean([p["trigrams"][k] for k in keys], 0)

    def read(xs, way):
        h, out, n = np.zeros(toxicity.HIDDEN), [], toxicity.HIDDEN
        for x in xs:
            a, b = x @ p[f"{way} in"] + p[f"{way} bias"], h @ p[f"{way} state"]
            z, gate = sigmoid(a[:n] + b[:n]), sigmoid(a[n : 2 * n] + b[n : 2 * n])
            h = z * h + (1 - z) * np.tanh(a[2 * n :] + gate * b[2 * n :])
            out.append(h)
        return out

    def logit(window):
        xs = [embedded(w) for w in window]
        states = [np.concatenate(s) for s in zip(read(xs, "ahead"), read(xs[::-1], "back")[::-1])]
        weight = np.exp([np.tanh(s @ p["attention in"]) @ p["attention out"] for s in states])
        return (weight / weight.sum()) @ np.array(states) @ p["out"] + p["out bias"][0]

    asked = [None, "", "?!", "Rain", "new words", *texts[:12]]
    data = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").repartition(2)
    found = {r.doc_id: r for r in toxicity.detect(data, model).collect()}
    for i, text in enumerate(asked):
        own = re.findall("[a-z]+", (text or "").lower())
        starts = {min(s, max(len(own) - toxicity.WINDOW, 0)) for s in range(0, max(len(own) - toxicity.WINDOW + toxicity.STRIDE, 1), toxicity.STRIDE)}
        want = sigmoid(model.slope * max(logit(own[s : s + toxicity.WINDOW]) for s in starts) + model.offset) if own else 0
        assert found[i].score == pytest.approx(want, abs=1e-4) and found[i].predicted == (found[i].score >= 0.5)
    scores = toxicity.score(pa.array(texts), model)
    assert ((scores >= 0.5) == toxic).mean() > 0.95
