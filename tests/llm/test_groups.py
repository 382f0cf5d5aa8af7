"""Near-duplicate documents and vectors against brute force over small made-up rows."""

import random

import numpy as np
import pandas as pd
import pytest

from addrforge.llm.components import connected_components
from addrforge.llm.simhash import keep_one_per_group, near_pairs, simhash, simhash_groups
from addrforge.llm.vectors import Forest, near_duplicate_vectors


def groups_of(n, linked):
    """The smallest member of each one's group."""
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(rows) == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert len(rows) == 71


def test_near_pairs_miss_none(spark):
    r = random.Random(5)
    bits = [r.getrandbits(64) for _ in range(30)]
    for base in bits[:20]:
        for flips in (1, 2, 3, 4):
            value = base
            for at in r.sample(range(64), flips):
                value ^= 1 << at
            bits.append(value)
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    found = {tuple(sorted(p)) for p in near_pairs(spark.createDataFrame(list(enumerate(signed)), "node long, bits long")).collect()}
    assert found == {(i, j) for i in range(len(bits)) for j in range(i + 1, len(bits)) if (bits[i] ^ bits[j]).bit_count() <= 3}


def test_documents_group_like_brute_force(spark):
    r = random.Random(2)
    words = ["w%d" % i for i in range(300)]
    texts = [None, "", "One two", "one  TWO", "é É"] + [" ".join(r.choices(words, k=400)) for _ in range(6)]
    texts += [t.replace(t.split()[7], "other", 1) for t in texts[5:]] + [texts[5], "a" * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    rows = {x.doc_id: x for x in simhash_groups(docs).collect()}
    bits = [simhash(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 3]
    assert [rows[i].component_id for i in range(len(texts))] == groups_of(len(texts), linked)
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{b:016x}" for b in bits]
    kept = keep_one_per_group(docs.union(docs.limit(1)))
    assert sorted(x.doc_id for x in kept.collect()) == sorted(set(groups_of(len(texts), linked)))
    assert kept.columns == docs.columns
    nameless = spark.createDataFrame([(None, "One two", "x"), (None, None, None)], docs.schema)
    assert sorted(x.text or "" for x in keep_one_per_group(docs.filter("doc_id > 1").union(nameless)).filter("doc_id is null").collect()) == ["", "One two"]
    assert simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("leaf", [1000, 20])
def test_vectors_link_like_brute_force(spark, leaf):
    random_rows = np.random.default_rng(4)
    base = random_rows.standard_normal((60, 16))
    vectors = np.concatenate([base, base + 0.04 * random_rows.standard_normal((60, 16)), base[:5]]).tolist()
    rows = [(i, v, i % 60 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, vectors[0], None), (904, [], 0), (905, [1.0], 0)]
    found = {x.vec_id: x for x in near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), leaf=leaf, trees=6).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    assert [found[i].n_links for i in range(len(rows))] == near.sum(1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == groups_of(len(rows), np.argwhere(near).tolist())
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))


def test_forest_with_few_trees_finds_nearly_all_links(spark):
    """Labels of very different sizes, a clump of near copies, and a sample that misses most rows."""
    r = np.random.default_rng(8)
    base = r.standard_normal((1_500, 32))
    vectors = np.concatenate([base, base[:1_000] + 0.08 * r.standard_normal((1_000, 32)), base[0] + 0.05 * r.standard_normal((300, 32))])
    labels = np.array([*(["hot"] * 1_200 + ["b", "c", "d"] * 100), *(["hot"] * 1_000), *(["hot"] * 300)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    forest = Forest(unit[::5], pd.Series(labels[::5]), 0.2, 0.98, trees=3, leaf=100, seed=1)
    leaves = forest.leaves(unit[labels == "hot"], "hot")
    assert max(np.unique([x for own in leaves for x in own], return_counts=True)[1]) < (labels == "hot").sum() / 2
    rows = [(i, v.tolist(), str(label), 7) for i, (v, label) in enumerate(zip(vectors, labels))]
    schema = "vec_id long, embedding array<double>, label string, leaf int"
    found = near_duplicate_vectors(spark.createDataFrame(rows, schema), leaf=100, sample=500).collect()
    links = {x.vec_id: x.n_links for x in found}
    assert all(links[i] <= n for i, n in enumerate(near.sum(1)))  # none below the least cosine, none twice
    assert sum(links.values()) >= 0.99 * near.sum()
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
