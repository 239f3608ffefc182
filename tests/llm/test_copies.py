"""Repeated lines, near copies and near vectors against plain pairwise versions."""

import random

import numpy as np
import pytest

from airseries.llm import components, embeddings, lines, near_copies
from pyspark.sql import functions as F


def least_linked(ids, links):
    """The smallest id that each id hangs together with."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(50, i) for i in range(1000, 1200)]
    links = chain + star + [(1199, 7), (3, 3), (None, 5), (101, 100)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "x long, y long")).collect()}
    real = [link for link in links if None not in link and link[0] != link[1]]
    assert got == least_linked({i for link in real for i in link}, real)


def without_repeats(texts, least):
    """Line runs that occur earlier, found by trying all pairs of places."""
    kept, places = {}, {}
    own = {d: [(i, x.strip(" ")) for i, x in enumerate((t or "").split("\n")) if x.strip(" ")] for d, t in enumerate(texts)}
    for d in own:
        for i, (_, line) in enumerate(own[d]):
            places.setdefault(line, []).append((d, i))
    for d, text in enumerate(texts):
        gone = set()
        for i, (at, line) in enumerate(own[d]):
            for e, j in places[line]:
                if (e, j) >= (d, i):
                    break
                n = 0
                while i + n < len(own[d]) and j + n < len(own[e]) and own[d][i + n][1] == own[e][j + n][1]:
                    n += 1
                if sum(len(x) for _, x in own[d][i : i + n]) >= least:
                    gone |= set(range(at, own[d][i + n - 1][0] + 1))
        kept[d] = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return kept


@pytest.mark.parametrize(("words", "least"), [(3, 6), (5, 10), (7, 14)])
def test_repeated_lines_equal_pairwise_search(spark, words, least):
    choose = random.Random(words)
    pool = ["a", "bb", "ccc", "", "dddd", " a", "eeeee"][:words]
    texts = ["\n".join(choose.choice(pool) for _ in range(choose.randrange(25))) for _ in range(30)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ranges", F.lit(1)).withColumn("text_hash", F.lit(2))
    out = lines.delete_repeated_lines(docs, least)
    assert out.columns == [*docs.columns, "lines_deleted"]
    assert {r.doc_id: r.text for r in out.collect()} == without_repeats(texts, least)
    assert lines.delete_repeated_lines(docs.where("false")).count() == 0


def test_equal_rows_of_a_document_count_once(spark):
    rows = [(1, "x" * 200 + "\nown"), (1, "x" * 200 + "\nown"), (2, "x" * 200 + "\nrest"), (None, "x" * 200)]
    out = lines.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == [(0, "x" * 200), (1, rows[0][1]), (1, rows[0][1]), (2, "rest")]


def test_equal_rows_of_a_document_do_not_break_runs_of_short_lines(spark):
    run = "\n".join(f"line {i} " + "x" * 33 for i in range(10))
    rows = [(1, run), (1, run), (2, run + "\nrest"), (3, "own\n" + run), (3, "own\n" + run)]
    out = lines.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in out) == [(1, run), (1, run), (2, "rest"), (3, "own"), (3, "own")]


def test_near_copies_equal_pairwise_groups(spark):
    choose = random.Random(2)
    word = lambda: "".join(choose.choice("abcdefgh") for _ in range(5))
    bases = [[word() for _ in range(choose.choice([3, 40, 120]))] for _ in range(12)]
    texts = [None, "", " \n", "one", "ONE", "two words"]
    for _ in range(150):
        words = list(choose.choice(bases))
        for _ in range(choose.randrange(0, 1 + len(words) // 25)):
            words[choose.randrange(len(words))] = word()
        texts.append(" ".join(words))
    docs = spark.createDataFrame([*enumerate(texts), (10, texts[10]), (None, "one")], "doc_id long, text string").withColumn("copy", F.lit(1))
    sets = near_copies.shingles(texts, near_copies.word_rarity(docs))
    full = [i for i, (names, _) in enumerate(sets) if len(names)]
    alike = [(a, b) for a in full for b in full if a < b and near_copies.similarity(sets[a], sets[b]) >= 0.8]
    wanted = least_linked(range(len(texts)), alike)
    got = near_copies.near_groups(docs).collect()
    assert len(got) == len(texts) + 2 and all(r.kept == (r.doc_id == r.group_id) for r in got)
    wrong = [r for r in got if r.doc_id is not None and r.group_id != wanted[r.doc_id]]
    assert len(wrong) <= 1  # a pair just above the threshold is a candidate with probability 0.998
    assert near_copies.near_groups(docs.where("false")).count() == 0


def test_near_copies_among_pages_of_one_template(spark):
    choose = random.Random(5)
    word = lambda: "".join(choose.choice("abcdefgh") for _ in range(7))
    template = [word() for _ in range(600)]
    texts = []
    for _ in range(60):  # pairs of pages at about 0.85, at about 0.7 to all others
        common = [word() for _ in range(12)]
        texts += [" ".join(template + common + [word() for _ in range(8)]) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = near_copies.shingles(texts, near_copies.word_rarity(docs))
    bands = near_copies.band_keys(sets)
    everyone = range(len(texts))
    alike = [(a, b) for a in everyone for b in everyone if a < b and near_copies.similarity(sets[a], sets[b]) >= 0.8]
    assert alike == [(a, a + 1) for a in everyone[::2]]
    candidates = [(a, b) for a, b in alike if (bands[a] == bands[b]).any()]
    assert len(candidates) >= len(alike) - 1
    got = {r.doc_id: r.group_id for r in near_copies.near_groups(docs).collect()}
    assert got == least_linked(everyone, candidates)


def test_similar_texts_meet_at_a_rare_shingle(spark):
    choose = random.Random(4)
    word = lambda: f"w{choose.randrange(3000)}"
    stem = [[word() for _ in range(200)] for _ in range(3)]
    texts = []
    for i in range(45):  # copies of three texts with more and more words changed, and pages of one template
        words = list(stem[i % 3])
        for _ in range(choose.randrange(8)):
            words[choose.randrange(200)] = word()
        texts.append(" ".join(words[: 200 - choose.randrange(25)]))
    texts += [" ".join(stem[0][:140] + [word() for _ in range(60)]) for _ in range(20)]
    rarity = spark.sparkContext.broadcast(np.ones(near_copies.WORD_BUCKETS))
    sets = near_copies.shingles(texts, rarity.value)
    ids = range(len(texts))
    alike = {(i, j) for i in ids for j in ids if i < j and near_copies.similarity(sets[i], sets[j]) >= 0.8}
    members = spark.createDataFrame([(i, i) for i in ids], "id long, group long")
    rare = near_copies._rare_shingles(members, spark.createDataFrame(list(enumerate(texts)), "id long, text string"), rarity, 0.8).collect()
    met = set()
    for a in rare:
        for b in rare:
            if a.bucket == b.bucket and a.id < b.id and min(a.rest, b.rest) * 1.8 >= 0.8 * (a.weight + b.weight) * (1 - 1e-9):
                met.add((a.id, b.id))
    assert alike and alike <= met
    assert not any(i >= 45 and j >= 45 for i, j in met)


def test_samples_agree_as_often_as_sets_are_alike():
    random_sets = np.random.default_rng(0)
    names = near_copies.mix(np.arange(1, 2001, dtype=np.uint64))
    weights = random_sets.gamma(2, 1, 2000)
    pairs = []
    for k in range(150):
        mine = near_copies.mix(names + np.uint64(k))
        pairs += [(mine[:1700], weights[:1700]), (mine[150:], weights[150:])]
    keys = near_copies.band_keys(pairs)
    expected = near_copies.similarity(pairs[0], pairs[1]) ** near_copies.ROWS
    assert (keys[::2] == keys[1::2]).mean() == pytest.approx(expected, abs=0.05)


@pytest.mark.parametrize("cell_rows", [9, 2048])
def test_near_vectors_equal_all_pairs(spark, cell_rows):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(12, 8))
    vectors = [base[draw.integers(12)] + draw.normal(size=8) * draw.choice([0, 0.02, 0.12, 0.4]) for _ in range(120)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(200, None), (201, []), (202, [0.0] * 8), (203, [float("nan")] + [1.0] * 7), (204, [None] + [1.0] * 7), (205, [float("inf")] * 8)]
    rows += [(206, [1.0, 2.0]), (207, [2.0, 4.0]), (208, rows[0][1])]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit(1)), 0.95, cell_rows).collect()
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 200 or i > 205}
    links = [(a, b) for a in good for b in good if a < b and len(good[a]) == len(good[b]) and good[a] @ good[b] >= 0.95]
    component = least_linked([i for i, _ in rows], links)
    n = {i: sum(i in link for link in links) for i, _ in rows}
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == sorted((i, n[i], component[i], component[i] == i) for i, _ in rows)


def test_comparing_vectors_writes_none_of_them_per_pair(spark):
    draw = np.random.default_rng(5)
    rows = [(i, 1, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(60, 8)))]
    links = embeddings._links(spark.createDataFrame(rows, "id long, copies long, vector array<double>"), 60, 0.95, 10)
    # Blocks are read where they lie; a shuffle would write every vector once for each other block.
    assert "Exchange" not in links._jdf.queryExecution().executedPlan().toString()
