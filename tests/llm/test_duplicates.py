"""Near-duplicates, repeated passages and connected components against plain versions."""

import random
import re

import numpy as np
import pytest
import xxhash

from tablewright.llm import simhash, substrings
from tablewright.llm.graph import connected_components

DOCS = "doc_id long, text string, print string, component string"


def groups(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(300, 400)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)] + [(5, 5)]
    got = connected_components(spark.createDataFrame(links + links[:9] + [(None, 3)], "a long, b long"))
    nodes = {x for a, b in links for x in (a, b) if a != b}
    assert {tuple(r) for r in got.collect()} == set(groups(links[:-1], nodes).items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("text", ["", " \t", "One", "one two", "a b c", "A b C a b c\nd", "x " * 900, "É é\x85z q"])
def test_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text.encode(), 3) % 2**64 == want


def test_links_connect_what_is_near(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 50)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(300)} | {0, 1, 2**64 - 1}
    for seed in list(prints)[:30]:
        for _ in range(rng.choice([1, 1, 60])):
            prints.add(seed ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints = sorted(prints)
    rng.shuffle(prints)
    rows = [(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)]
    got = simhash.near_links(spark.createDataFrame(rows, "print long, id long")).collect()
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert groups(got, range(len(prints))) == groups(near, range(len(prints)))


def test_near_duplicates_of_odd_rows(spark):
    rows = [(4, None, "x", "y"), (2, "", "x", "y"), (9, "same words here now", None, None), (9, "same words here now", None, None),
            (7, "SAME words\nhere now", None, None), (8, "all other text than that", None, None), (None, "same words here now", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((str(r.doc_id), r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [("2", 2), ("4", 2), ("7", 7), ("8", 8), ("9", 7), ("9", 7), ("None", 7)]
    left = simhash.one_of_each(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 7, 8}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))
    passage = prose(80)
    rows = [(1, f"{prose(50)} {passage} {prose(50)}"), (2, f"{prose(31)} {passage}"), (3, prose(300)), (4, None), (5, ""), (6, "short")]
    found = substrings.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept) for r in found} == {(1, True), (2, False)}
    texts = dict(rows)
    for r in found:
        assert texts[r.doc_id].encode()[r.start:r.start + r.length].decode() in passage and r.length > 250


def test_chunks_give_the_text_back():
    text = "".join(random.Random(1).choices("abc é\n", k=9000)).encode()
    for t in (text, text[:3], text[:49], text[:50], b"a" * 5000):
        places = substrings.cuts(t).tolist()
        assert places[0] == 0 and places[-1] == len(t) and places == sorted(set(places))
    inside = set(substrings.cuts(text[1000:3000]) + 1000) & set(substrings.cuts(text))
    assert len(inside) > 0.9 * 2000 / 60


def test_exactly_one_row_of_each_group_stays(spark):
    long = "one two three four five six seven eight nine ten"
    rows = [(1, long), (1, long), (2, long), (2, "some other text that nobody else has"), (None, long), (None, "a text without an id"),
            (None, "a text without an id"), (3, None), (4, "")]
    left = simhash.one_of_each(spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], "doc_id long, text string, print string, row int"))
    assert left.columns == ["doc_id", "text", "print", "row"]
    assert sorted(map(str, ((r.doc_id, r.text) for r in left.collect()))) == sorted(map(str, [rows[0], rows[3], rows[5], rows[7]]))
    assert simhash.one_of_each(left.limit(0)).count() == 0


def test_a_run_is_measured_before_it_is_cut(spark, monkeypatch):
    """Chunks that are kept and others take turns in the third text."""
    rng = random.Random(2)
    parts = ["".join(rng.choices("abcdefgh ", k=70)) for _ in range(8)]
    rows = [(1, "".join(p + "#" * 60 for p in parts[::2])), (2, "".join(parts)), (3, "".join(parts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r for r in substrings.repeated_passages(docs, 300).collect() if r.doc_id == 2]
    assert sum(r.length for r in found) == len(rows[1][1])
