"""Similar texts and vectors against comparison of all pairs, on rows made up for the tests."""

import random
from collections import Counter

import numpy as np

from shelfspark.llm import overlap
from shelfspark.llm import vectors as V
from shelfspark.operators.graph import components
from shelfspark.llm.overlap import similar_texts


def classes(nodes, linked):
    """Smallest node reachable from each node."""
    least = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (130, 129)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 131)}}


def test_groups_equal_those_of_all_pairs(docs_of, texts, monkeypatch):
    monkeypatch.setattr(overlap, "_GROUP_TOKENS", 2000)
    random.seed(3)
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two"), (5, "one  two\n")]
    for copies, size in ((25, 12), (40, 60), (30, 300), (5, 2500)):
        words = texts(1000 * size, size).split()
        for _ in range(copies):
            new = words.copy()
            for _ in range(random.randrange(0, max(2, size // 15))):
                new[random.randrange(size)] = random.choice("abc")
            rows.append((len(rows), " ".join(new)))
    rows.append((len(rows), rows[-1][1]))
    sets = {i: shingle_set(t) for i, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    found = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in similar_texts(docs_of(*rows)).collect()}
    least, links = classes(sets, pairs), Counter(x for pair in pairs for x in pair)
    assert found == {i: (len(sets[i]), links[i], least[i]) for i in sets}
    assert similar_texts(docs_of(*rows).limit(0)).count() == 0


def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(V, "SHARD_ROWS", 400)
    monkeypatch.setattr(V, "_QUERY_ROWS", 600)
    make = np.random.default_rng(5)
    centre = make.standard_normal((300, 16))
    data = np.concatenate([centre, centre[:200] + 0.1 * make.standard_normal((200, 16)), centre[0] + 0.15 * make.standard_normal((500, 16))])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    truth = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = [(i, x.tolist()) for i, x in enumerate(data)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0, 2.0]), (5005, [])]
    out = {r.vec_id: r for r in V.similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    found = np.array([out[i].n_links for i in range(len(data))])
    assert len(out) == len(rows) and (found <= truth).all() and found.sum() >= 0.95 * truth.sum()
    assert all(out[i].n_links == 0 and out[i].kept for i in range(5000, 5006))


def test_vectors_of_any_scale_link_and_an_empty_table_stays_empty(spark):
    rows = [(1, [1e200, 2e200]), (2, [1e-200, 2e-200]), (3, [1.0, 2.0]), (4, [2.0, -1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in V.similar_vectors(table).collect()} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4)}
    assert V.similar_vectors(table.limit(0)).collect() == []


def test_a_shard_of_near_copies_is_searched_whole():
    make = np.random.default_rng(2)
    data = make.standard_normal(32) + 0.1 * make.standard_normal((6000, 32))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    world = V.SmallWorld(data)
    found = [len(x) + len(y) for x, y in world.search(data[:500], 0.95, 64)]
    truth = (data[:500] @ data.T >= 0.95).sum(axis=1)
    assert (abs(np.array(found) - truth) <= 2 + truth * 0.01).all() and truth.mean() > 3000
