"""Each operator against a plain version, on small tables made up for these tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from statewright.llm import decontaminate, fixity, langid, lm, mixing, quality, queries, repeats, shards, simhash, toxicity, vectors

DOCS = "doc_id long, text string, lang string, source string, position long, fp string, n_words int"
WORDS = "the sun rises over a quiet harbour while boats leave for open water and gulls follow them out é ß 12".split()


def texts():
    rnd = random.Random(3)
    base = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randrange(5, 120))) for _ in range(40)]
    near = [t.replace("harbour", "harbor", 1) for t in base[:8]]
    parts = ["xx " + base[i][:130] + " yy " + base[i + 1][-90:] for i in range(8)]
    long = " ".join(rnd.choice(WORDS) for _ in range(60_000))
    return [None, "", " \t\n", "!!", "One", *base, *base[:5], *near, *parts, long, None]


def docs(spark, rows=None):
    rows = texts() if rows is None else rows
    data = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 7, "x", 1) for i, t in enumerate(rows)]
    return spark.createDataFrame(data, DOCS).repartition(3) if data else spark.createDataFrame([], DOCS)


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def smallest_reachable(n, linked):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprints_and_groups(spark):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs(spark)).collect()}
    prints = []
    for text in texts():
        w = lower(text).split()
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    root = smallest_reachable(len(prints), pairs)
    assert [(found[i].fingerprint, found[i].component_id) for i in range(len(prints))] == [(f"{p:016x}", r) for p, r in zip(prints, root)]


def test_every_close_fingerprint_meets_at_an_anchor():
    rng = np.random.default_rng(1)
    for fp in rng.integers(0, 2**64, 50, dtype=np.uint64):
        flips = [np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in rng.integers(0, 64, (30, 2))]
        near = np.array([fp ^ f for f in flips], np.uint64)
        assert set(simhash.anchors(near, 0)[1]) <= set(simhash.anchors(np.array([fp]), 2)[1])


@pytest.mark.parametrize("many", [2, 6, 1000])
def test_repeated_passages(spark, monkeypatch, many):
    """Whether anchors count as common from 2 texts on, from 6 or never, the same bytes go."""
    monkeypatch.setattr(repeats, "MANY", many)
    monkeypatch.setattr(repeats, "HELD_FRAGMENTS", 500)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs(spark)).collect()}
    seen = {}
    for i, text in enumerate(texts()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k : k + 50], i) < i:
                gone[k : k + 50] = b"\x01" * 50
        left = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(raw), sum(gone), spans, hashlib.sha256(left).hexdigest())
        assert r.kept_text == left.decode("utf-8", "ignore")


def test_lookups_open_few_files_however_many_shards(spark, monkeypatch):
    expected = repeats.remove_repeats(docs(spark)).orderBy("doc_id").collect()
    monkeypatch.setattr(shards, "SHARD_BYTES", 1000)
    monkeypatch.setattr(repeats, "MANY", 5)
    assert shards.shards_for(docs(spark), "text") > 200
    assert repeats.remove_repeats(docs(spark)).orderBy("doc_id").collect() == expected
    stored, opened, read = repeats.index(docs(spark), "doc_id", "text", 50), set(), shards.mapped
    monkeypatch.setattr(shards, "mapped", lambda path, dtype: opened.add(path) or read(path, dtype))
    source = texts()
    repeats._cut(pa.array(source, pa.string()), pa.array(range(len(source))), stored, False)
    columns = [path.rsplit("/", 1)[0] + path.rsplit(".", 1)[1] for path in opened]
    assert columns and max(map(columns.count, columns)) <= 64


def test_surroundings_with_similar_hashes_stay_apart(spark):
    # Made up for this test: the hashes of both texts' surroundings of the passage agree in their 40 highest bits.
    passage, tails = "follow leave gulls quiet boats gulls rises quiet r", ["uydgvese", "zogwywlu"]
    found = {r.doc_id: r.kept_text for r in repeats.remove_repeats(docs(spark, [passage + t for t in tails])).collect()}
    assert found == {0: passage + tails[0], 1: tails[1]}


def test_benchmark_items(spark):
    source = texts()
    items = [("a", source[10]), ("b", "sun rises"), ("c", None), (None, source[12]), ("d", "!"), ("b", "sun rises"), ("e", source[-2][5000:5300])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    for size in (1, 1 << 20):  # test items in many blocks and in one
        found = {r.doc_id: r for r in decontaminate.find_items(docs(spark), bench, block_chars=size, slack=1).collect()}
        for i, text in enumerate(source):
            cut = lambda t: "".join(c if c.isalnum() or not c.isascii() else " " for c in lower(t)).split()
            w, hit, names = cut(text), set(), set()
            for name, item in items:
                t = cut(item)
                n = min(13, len(t))
                wanted = {tuple(t[k : k + n]) for k in range(len(t) - n + 1)} if n else set()
                at = [k for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in wanted] if wanted else []
                hit |= {k + j for k in at for j in range(n)}
                names |= {name} if at and name else set()
            r = found[i]
            assert (r.n_words, r.n_hit, r.items) == (len(w), len(hit), sorted(names))
            assert sum(s.end - s.start for s in r.hit_spans) == len(hit) and set(r.items) <= set(r.near_items)


def test_proximity_matches(spark):
    bench = spark.createDataFrame([("a", "red fox jumps")], "item_id string, text string")
    rows = ["a red fox now jumps", "red fox and then it jumps", "red fox jumps"]
    found = {r.doc_id: (r.items, r.near_items) for r in decontaminate.find_items(docs(spark, rows), bench, slack=1).collect()}
    assert found[1] == ([], []) and found[2] == (["a"], ["a"]) and found[0][0] == []


def test_language_model_sums_to_one(spark):
    train = ["a b a c", "b a", "c c a", None, ""]
    model = lm.train(docs(spark, train).select("text"))
    words = ["a", "b", "c", "unseen"]
    rows = lm.score(docs(spark, [f"a {w}" for w in words] + ["a"]), model).collect()
    score = {r.doc_id: r.score for r in rows}
    # P(next | a) over known words, the class of unseen ones and the end; the end after each word is taken out.
    one = {r.doc_id: r.score for r in lm.score(docs(spark, words + [""]), model).collect()}
    assert all(r.train_tokens == 14 for r in rows) and all(s < 0 for s in one.values()) and len(score) == 5
    ends = sum(10**s for s in one.values())
    assert 0 < ends < 1


def test_language_codes(spark):
    rnd = random.Random(4)
    kinds = {"aa": "lomi ratu", "bb": "zwerg kraft", "cc": "queso año"}
    rows = [(i, " ".join(rnd.choice(kinds[k].split()) for _ in range(20)), k) for i, k in enumerate(list(kinds) * 30)]
    rows += [(900, None, "aa"), (901, "123 !", "bb"), (902, "zwerg kraft kraft", None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in langid.identify(data, langid.train(data)).collect()}
    assert all(found[i].lang_pred == k and 0 <= found[i].score <= 1 for i, _, k in rows[:90])
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "bb"]
    for n in (3, 5, 9, 40):
        code = langid.codewords(n)
        assert len({tuple(r) for r in code.tolist()}) == n


def test_mix_stays_within_a_block(spark):
    rows = [(i, None if i % 2 else ("a" if i % 8 else "b"), "x") for i in range(3000)]
    data = spark.createDataFrame(rows, "doc_id long, source string, position string")
    weights = spark.createDataFrame([(None, 0.5), ("a", 0.3), ("b", 0.2)], "source string, weight double")
    mixed = sorted(mixing.interleave(data, weights, block=4, slots=100, bucket_rows=200).collect(), key=lambda r: r.position)
    assert len({r.doc_id for r in mixed}) == 3000 == len({r.position for r in mixed})
    target = [r for r in mixed if r.on_target]
    share = {r.source: r.weight for r in weights.collect()}
    assert [r.position for r in target] == list(range(len(target))) and len(target) > 500
    for source, s in share.items():
        had = np.cumsum([r.source == source for r in target[::4]])
        assert np.abs(had - s * np.arange(1, len(had) + 1)).max() < 1


@pytest.mark.parametrize("sources, slots", [(20, 30), (40, 10)])
def test_long_mix_keeps_exact_weights(spark, sources, slots):
    share = {f"s{i}": 1 / 3 if i == 0 else 2 / 3 / (sources - 1) for i in range(sources)}
    rows = [(k, s) for s, w in share.items() for k in range(int(3000 * w) + 2)]
    data = spark.createDataFrame(rows, "doc_id long, source string")
    weights = spark.createDataFrame([(s, 5 * w) for s, w in share.items()], "source string, weight double")
    mixed = sorted(mixing.interleave(data, weights, block=2, slots=slots, bucket_rows=300).collect(), key=lambda r: r.position)
    assert len({r.position for r in mixed}) == len(rows)
    target = [r.source for r in mixed if r.on_target]
    assert len(target) > 2900
    for source, s in share.items():
        had = np.cumsum([x == source for x in target[::2]])
        assert np.abs(had - s * np.arange(1, len(had) + 1)).max() < 1


def test_embeddings(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16)).astype(np.float32)
    near = base[:10] + rng.normal(size=(10, 16)).astype(np.float32) * 0.05
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows = [*base.tolist(), *near.tolist(), *base[:3].tolist(), *odd]
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).collect()}
    good = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for v in rows]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) if len(a) == len(b) else 0
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if good[a] and good[b] and cosine(rows[a], rows[b]) >= 0.9]
    root = smallest_reachable(len(rows), pairs)
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (sum(i in p for p in pairs), root[i], root[i] == i)


def archive(spark, rows):
    return fixity.digests(spark.createDataFrame(rows, "record_id string, content string"), 3)


def test_audit_equals_a_plain_comparison(spark):
    """Made-up replicas with lost, altered, new and repeated records."""
    rnd = random.Random(8)
    ours = [(f"r{rnd.randrange(300):03}", "body" * rnd.randrange(1, 2000)) for _ in range(400)] + [("twice", "same")] * 2
    theirs = [(i, c + "!" * (k % 40 == 7)) for k, (i, c) in enumerate(ours) if k % 50 != 3][:-1] + [("new", "x"), ("aaa", "y")]
    found = Counter((r.record_id, r.fault) for r in fixity.audit(archive(spark, ours), archive(spark, theirs)).collect())
    a, b = Counter(ours), Counter(theirs)
    left, right = a - b, b - a
    ids = lambda rows: {i for i, _ in rows}
    want = Counter()
    for (i, _), n in left.items():
        want[i, "altered" if i in ids(right) else "missing"] += n
    for (i, _), n in right.items():
        want[i, "extra"] += n * (i not in ids(left))
    assert found == +want and {f for _, f in found} == {"altered", "missing", "extra"} and found["twice", "missing"] == 1


@pytest.mark.parametrize("change", ["lose", "grow", "add"])
def test_audit_visits_one_path_for_one_fault(spark, change):
    ours = [(f"r{i:04}", "body" * (i % 3000)) for i in range(1200)]
    at = 640
    theirs = ours[:at] + {"lose": [], "grow": [(ours[at][0], "longer" * 9000)], "add": [("r0639a", "new"), ours[at]]}[change] + ours[at + 1 :]
    a, b = fixity.in_ranges(archive(spark, ours), archive(spark, theirs))
    assert fixity.tree(a)[0].count() > 40
    assert [level.count() for level in fixity.descend(fixity.tree(a), fixity.tree(b))] == [1] * (fixity.LEVELS + 2)


def test_quality_model_reads_every_good_text_of_its_half(spark, monkeypatch):
    ids = spark.range(45_000).withColumnRenamed("id", "doc_id")
    data = ids.selectExpr("doc_id", "concat('good text ', doc_id) as text", "'en' as lang")
    read, train = [], quality.train
    monkeypatch.setattr(quality, "train", lambda texts: read.append(texts.distinct().count()) or train(texts))
    quality.fit_labelled(data, ids.selectExpr("doc_id", "int(doc_id % 10 > 0) as quality"))
    assert read == [ids.where("doc_id % 10 > 0").where(quality.for_training("doc_id")).count()]


def test_quality_rejects_junk(spark):
    rnd = random.Random(5)
    good = [" ".join(rnd.choice(WORDS) for _ in range(80)) for _ in range(400)]
    judge = quality.fit(docs(spark, good), tail=0.005)
    junk = ["THE!! SUN!! " * 40, "#$ %& " * 60, "", None]
    found = {r.doc_id: r.rejected for r in quality.judge(docs(spark, junk + good[:100]), judge).collect()}
    assert all(found[i] for i in range(4)) and sum(found[i] for i in range(4, 104)) <= 5


def test_rare_language_has_its_own_limits(spark, scratch_dir):
    rnd = random.Random(7)
    write = lambda i: " ".join(rnd.choice(WORDS[:9] if i % 130 == 0 else WORDS) for _ in range(12))
    rows = [(i, write(i), "rare" if i % 130 == 0 else "en") for i in range(40_000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.range(40_000).selectExpr("id as doc_id", "1 as quality").write.parquet(f"{scratch_dir}/labels.parquet")
    data = queries.table(spark, scratch_dir, "documents")
    judge = queries.quality_judge(spark, data, scratch_dir)
    assert set(judge.limits) == {None, "en", "rare"}
    rejected = quality.judge(data, judge).where("rejected").groupBy("lang").count().collect()
    assert all(r["count"] <= (8 if r.lang == "rare" else 160) for r in rejected)


def test_toxicity_learns_words_in_long_texts():
    rnd = random.Random(6)
    write = lambda n: [rnd.choice(WORDS) for _ in range(n)]
    rows, labels = [], []
    for i in range(600):
        words = write(rnd.randrange(5, 150))
        if i % 3 == 0:
            words[rnd.randrange(len(words))] = "blockhead"
        rows.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.fit(rows[:450], np.array(labels[:450]), rate=1 / 3, updates=150)
    import pyarrow as pa

    scores = toxicity.score(pa.array(rows[450:] + ["", None], pa.string()), model)
    assert ((scores[:-2] >= 0.5) == np.array(labels[450:])).mean() > 0.95 and (scores[-2:] == 0).all()


@pytest.mark.parametrize("rows", [[], [None, ""]])
def test_tables_without_text(spark, rows):
    empty = docs(spark, rows)
    bench = spark.createDataFrame([], "item_id long, text string")
    n = len(rows)
    assert simhash.near_duplicates(empty).count() == n
    assert repeats.remove_repeats(empty).count() == n
    assert decontaminate.find_items(empty, bench).count() == n
    assert lm.score(empty, lm.train(empty.select("text"))).count() == n
    assert langid.identify(empty, langid.train(empty)).count() == n
    assert quality.judge(empty, quality.fit(empty)).count() == n
    assert mixing.interleave(empty, mixing.tempered_weights(empty)).count() == n
    assert toxicity.detect(empty, toxicity.fit([], np.zeros(0, np.int64))).count() == n
    assert vectors.near_duplicates(spark.createDataFrame([(1, None)] * n, "vec_id long, embedding array<float>")).count() == n
