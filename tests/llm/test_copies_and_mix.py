"""Exact copies, near-copies, repeated passages and mixing on small tables, against direct computations."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import exact_copies, mixing, near_copies, repeats

LETTERS = "abcdefghij"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(LETTERS, k=5)) for _ in range(n)]


def corpus() -> list[tuple[int, str | None]]:
    """Invented texts: copies, edited copies, shared passages, long, short, empty and NULL ones."""
    base, passage = words(300, 1), words(60, 2)
    edited = [list(base) for _ in range(12)]
    for i, text in enumerate(edited):
        for at in random.Random(i).sample(range(300), i):
            text[at] = "changed"
    texts = [" ".join(base), " ".join(base).upper(), "  ".join(base), *map(" ".join, edited)]
    texts += [" ".join(words(80, 10 + i) + passage + words(30, 50 + i)) for i in range(6)]
    texts += [" ".join(words(20_000, 99)), " ".join(passage[:50]), " ".join(passage[:49])]
    texts += [None, None, "", " \t\n", "one", "one", "One two three", "ÉTÉ été", "été été"]
    order = list(range(len(texts)))
    random.Random(5).shuffle(order)
    return list(zip(order, texts))


def lowered(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_copies_keep_the_largest_id(documents):
    rows = corpus()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    found = {r["doc_id"]: r for r in exact_copies.mark_copies(documents(rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        same, row = groups[lowered(text)], found[doc_id]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), doc_id == max(same))
        assert row["text_sha256"] == hashlib.sha256(lowered(text).encode()).hexdigest()
    docs = documents(rows)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {max(same) for same in groups.values()}


def test_exact_copies_of_one_hot_text_and_repeated_ids(documents):
    rows = [(i, "same") for i in range(500)] + [(7, "same"), (None, "same"), (None, "alone")]
    found = exact_copies.mark_copies(documents(rows)).collect()
    assert len(found) == 503
    assert Counter((r["keep_id"], r["group_size"]) for r in found) == {(499, 502): 502, (None, 1): 1}


def shingles(text: str | None) -> frozenset:
    w = lowered(text).encode().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_regions_with_the_same_nodes_count_once(spark):
    regions = [(1, [10, 11, 12, 13]), (2, [10, 11, 12, 14]), (3, [12, 15])]
    found = near_copies.shared_regions(spark.createDataFrame(regions, "node long, regions array<long>"))
    assert {(r["region"], r["node"]) for r in found.collect()} == {(10, 1), (10, 2), (12, 1), (12, 2), (12, 3)}


def test_odd_classes_never_differ_more_than_the_sets():
    draw = np.random.default_rng(3)
    for size in (1, 30, 300, 3000):
        both, one, other = np.split(draw.integers(0, 2**63, 3 * size, np.uint64), 3)
        left, right = (near_copies.odd_classes(np.r_[both, own]) for own in (one, other))
        bits = np.unpackbits((left ^ right).view(np.uint8)).sum()
        assert 0 < bits <= 2 * size


def test_texts_around_one_passage_are_not_compared_in_pairs(documents, monkeypatch):
    passage = words(90, 7)
    rows = [(i, " ".join(passage + words(14, 100 + i))) for i in range(40)]
    compared, links = [], near_copies.links

    def counted(pairs, sets):
        compared.append(pairs.count())
        return links(pairs, sets)

    monkeypatch.setattr(near_copies, "links", counted)
    found = near_copies.near_copy_groups(documents(rows)).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(i, i) for i in range(40)}
    assert sum(compared) < 100  # of 780 pairs, all with a similarity of 0.75


def test_linked_members_of_a_region_are_not_looked_at_again(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(near_copies, "FEW_PAIRS", 0)
    monkeypatch.setattr(near_copies, "FIRST_SHARE", 1)
    monkeypatch.setattr(near_copies, "links", lambda pairs, sets: compared.append(pairs.count()) or pairs)
    bits = [0] * near_copies.OUTLINE_LONGS, [0] * near_copies.CLASS_LONGS
    members = spark.createDataFrame([(7, node) for node in range(21)], "region long, node long")
    marks = spark.createDataFrame([(node, 9, *bits) for node in range(21)],
                                  "node long, size int, outline array<long>, odd array<long>")
    places = members.groupBy("node").agg(F.collect_list("region").alias("regions"))
    stars = spark.createDataFrame([(node, 0) for node in range(1, 20)], "a long, b long")
    for attempt in range(4):  # whichever node comes first, only node 20 is apart
        found, undecided, last = near_copies.compare(places, marks, members, stars, attempt, None)
        assert (found.count(), undecided, last) == (20, 20, False)
    assert compared == [1, 1, 1, 1]


def test_near_copies_match_all_pairs(documents):
    rows = corpus()
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a, left in sets.items():
            for b, right in sets.items():
                if left and 100 * len(left & right) >= 80 * len(left | right):
                    component[a] = component[b] = min(component[a], component[b])
    docs = documents(rows)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in sets}
    assert {r["doc_id"] for r in near_copies.drop_near_copies(docs).collect()} == set(component.values())


def test_repeated_passages_match_all_windows(documents):
    rows = corpus()
    first: dict[tuple, int] = {}
    split = {doc_id: (text or "").encode().split() for doc_id, text in rows}
    for doc_id, w in split.items():
        for i in range(len(w) - 49):
            window = tuple(w[i : i + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(documents(rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, w in split.items():
        covered = {
            j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < doc_id for j in range(i, i + 50)
        }
        kept = b" ".join(word for j, word in enumerate(w) if j not in covered)
        row = found[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(w), len(covered))
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_mix_meets_its_targets(documents):
    draw = random.Random(3)
    sources = {"a": 40, "b": 300, "c": 200, "d": 900, None: 60}
    rows = [
        (i, " ".join("w" * draw.randint(0, 60)), "en", source)
        for i, source in enumerate(s for s, n in sources.items() for _ in range(n))
    ] + [(5000, None, "en", "d"), (5001, "", "en", "empty")]
    docs = documents(rows)
    plan = {r["doc_id"]: r for r in mixing.plan_mix(docs).collect()}
    size = {doc_id: len((text or "").split()) for doc_id, text, _, _ in rows}
    total, taken, own, target = sum(size.values()), Counter(), Counter(), {}
    for doc_id, _, _, source in rows:
        row = plan[doc_id]
        assert row["size"] == size[doc_id] and 0 <= row["taken"] <= 3 * size[doc_id]
        taken[source] += row["taken"]
        own[source] += size[doc_id]
        target[source] = row["target"]
    # a, b, c, d, empty, NULL weigh 5, 2, 1, 5, 2, 1; what a limited source cannot give goes to the others.
    weight, limited = {"a": 5, "b": 2, "c": 1, "d": 5, "empty": 2, None: 1}, set()
    while True:
        level = (total - sum(3 * own[s] for s in limited)) / sum(w for s, w in weight.items() if s not in limited)
        more = {s for s, w in weight.items() if s not in limited and w * level > 3 * own[s]}
        if not more:
            break
        limited |= more
    for source, w in weight.items():
        assert target[source] == pytest.approx(3 * own[source] if source in limited else w * level)
        assert abs(taken[source] - target[source]) <= 1
    assert {r["doc_id"]: r for r in mixing.plan_mix(docs).collect()} == plan
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({d: r["copies"] for d, r in plan.items() if r["copies"]})


def test_null_and_repeated_ids_keep_their_texts(documents):
    words = [" ".join(f"{letter}{n}" for n in range(40)) for letter in "abcdefgh"]
    rows = [(None, words[0]), (None, words[1]), (None, words[1].upper()), (5, words[2]), (5, words[3]), (5, words[3])]
    rows += [(9, words[2]), (5, words[4]), (3, words[4] + " more"), (None, words[5]), (None, words[5] + " more")]
    unique = exact_copies.drop_copies(documents(rows))
    assert unique.columns == documents(rows).columns
    found = Counter((r["doc_id"], r["text"].lower()) for r in unique.collect())
    assert found == Counter({*rows} - {(5, words[2]), (None, words[1].upper())})
    apart = near_copies.drop_near_copies(unique)
    assert apart.columns == unique.columns
    left = Counter((r["doc_id"], r["text"].lower().removesuffix(" more")) for r in apart.collect())
    assert left == Counter([(None, words[0]), (None, words[1]), (9, words[2]), (5, words[3]), (3, words[4]), (None, words[5])])
    for docs in (apart, documents(rows)):
        copies = Counter(r["copies"] for r in mixing.plan_mix(docs).collect())
        assert mixing.apply_mix(docs).count() == sum(n * times for n, times in copies.items()) == docs.count()


@pytest.mark.parametrize(
    "job", [exact_copies.mark_copies, near_copies.near_copy_groups, repeats.remove_repeats, mixing.plan_mix]
)
def test_empty_tables_give_no_rows(documents, job):
    assert job(documents([])).count() == 0
