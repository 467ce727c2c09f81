"""Every stage of the corpus pipeline and the whole run, on small tables made up for these tests."""

import random
import string

import pytest

import corpus_pipeline

WORDS = "the sun rises over a quiet harbour while boats leave for open water and gulls follow them out to sea each morning".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, rejected string, items int, position string"


def write(rnd, n):
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "s", "ly"]) for _ in range(n))


def docs(spark, texts, ids=None):
    rows = [(i, t, "en", f"s{k % 3}", len(t or ""), f"mine {k}", k, "mine") for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """400 good texts, then junk, a copy, a near copy, a shared passage, a text with a test item, and nulls."""
    rnd = random.Random(2)
    good = [write(rnd, rnd.randrange(60, 200)) for _ in range(400)]
    item = write(rnd, 30)
    junk = ["".join(rnd.choice(string.punctuation + string.digits) for _ in range(300)) for _ in range(40)]
    passage = " ".join(good[7].split()[:50])
    more = [good[3], good[5] + " sea", f"{write(rnd, 50)} {passage} {write(rnd, 50)}", f"{write(rnd, 20)} {item} {write(rnd, 20)}", None, None]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs(spark, good + junk + more).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 400), 0) for i in range(440)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_junk_goes(spark, folder):
    left = corpus_pipeline.keep_good(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert not set(ids(left)) & set(range(400, 440)) and len(set(ids(left)) & set(range(400))) >= 390
    assert {(r.rejected, r["items"], r.position) for r in left.collect()} <= {(f"mine {k}", k, "mine") for k in range(446)}


def test_one_row_of_each_group_stays(spark, folder):
    rnd = random.Random(4)
    a, b, c = (write(rnd, 80) for _ in range(3))
    #      copies of a       one id, two texts   one row three times   no ids
    rows = [(9, a), (4, a), (None, a), (5, b), (5, c), (6, write(rnd, 70))] + [(7, a + " " + b)] * 3 + [(None, c + b), (None, c + b), (None, None), (8, "")]
    left = corpus_pipeline.keep_one_copy(spark, docs(spark, [t for _, t in rows], [i for i, _ in rows]), folder)
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=repr) == sorted([(4, a), (5, b), (5, c), rows[5], (7, a + " " + b), (None, c + b), (8, "")], key=repr)


def test_repeated_passages_are_cut(spark, folder):
    passage = "a passage that is a good deal longer than fifty bytes and stands in two texts"
    left = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs(spark, [f"one {passage} end", f"two {passage} stop", passage, "", None]), folder).collect()}
    assert left[0].text == f"one {passage} end" and set(left) == {0, 1, 3, 4}
    assert passage not in left[1].text and left[1].text.startswith("two") and left[1].n_chars == len(left[1].text)


def test_texts_with_test_items_go(spark, folder):
    data = spark.read.parquet(f"{folder}/documents.parquet")
    assert set(ids(data)) - set(ids(corpus_pipeline.drop_test_passages(spark, data, folder))) == {443}


def test_every_document_gets_a_position(spark, folder):
    mixed = corpus_pipeline.mix_sources(spark, docs(spark, ["x"] * 90), folder)
    assert len({r.position for r in mixed.collect()}) == 90 and mixed.where("`own position` = 'mine'").count() == 90


def test_whole_run(spark, folder):
    kept = corpus_pipeline.run(spark, folder)
    found = set(ids(kept))
    assert not found & {*range(400, 440), 440, 443} and len(found & set(range(400))) > 385 and 442 in found
    rows = kept.collect()
    assert len({r.position for r in rows}) == len(rows)
    assert sorted(r.position for r in rows if r.on_target) == list(range(sum(r.on_target for r in rows)))
