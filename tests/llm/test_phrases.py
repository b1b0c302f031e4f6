"""Collocations against a direct count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import bit_filter, phrases


def direct(rows: list[tuple], least: int, best: int) -> set[tuple]:
    """The same report from counters over all phrases of up to five words."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    report = set()
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for longer, count in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    inside[longer[i : i + size]] = max(inside[longer[i : i + size]], count)
        scored = []
        for p, a in candidates.items():
            if inside[p] < a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            report.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return report


def test_phrases_equal_a_direct_count(documents, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 500)
    monkeypatch.setattr(phrases, "BLOCK", 50)
    draw = random.Random(5)
    words = ["of", "The", "the", "É", "é", "new\x0byork", "a\x1cb", "-", "x" * 300, "and\tso", "so"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!?", "\r\n"]
    rows = [(i, "".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randint(0, 60))),
             draw.choice(["en", "de", None, "und"]), "web") for i in range(300)]
    rows += [(7, "one two three four five six seven", "en", None)] * 9  # repeated rows count each time
    rows += [(900, None, "en", "web"), (901, "", "fr", "web"), (902, ".", "fr", "web"), (903, "so " * 20_000, "de", "web")]
    for least, best in ((3, 10_000), (9, 25)):
        found = phrases.collocations(documents(rows), least, best).collect()
        assert {tuple(row) for row in found} == direct(rows, least, best) and len(found) > 20
        assert len(found) == len(set(found))


def test_empty_tables_have_no_phrases(documents):
    assert phrases.collocations(documents([]).where("false")).count() == 0
    assert phrases.collocations(documents([(1, None), (2, " .")])).count() == 0


def test_marked_hashes_pass_the_filter(spark):
    rows = spark.range(0, 4000).select("id", F.xxhash64("id").alias("hash"))
    marks = bit_filter.mark(rows.where("id % 2 = 0").select("hash"))
    seen = bit_filter.with_mark(rows, F.col("hash"), marks, "seen").collect()
    assert all(row["seen"] for row in seen if row["id"] % 2 == 0)
    assert sum(row["seen"] for row in seen if row["id"] % 2) < 20
    hashes = np.array([row["hash"] for row in seen], np.int64).view(np.uint64)
    assert (bit_filter.among(hashes, bit_filter.to_array(marks)) == [row["seen"] for row in seen]).all()
