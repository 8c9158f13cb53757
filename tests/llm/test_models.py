"""Classifiers on made-up texts they have not seen, sharding and packing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import packing, quality, shards, toxicity

RNG = random.Random(6)
PROSE = lambda n: " ".join("".join(RNG.choices("abcdefghij", k=RNG.randint(3, 8))) for _ in range(n))


def test_quality(spark):
    texts = [(i, PROSE(120) if i % 3 else PROSE(60).upper().replace(" ", "!! "), i % 3 and 1) for i in range(240)]
    docs = spark.createDataFrame([t[:2] for t in texts] + [(900, None), (901, ""), (902, "word " * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(t[0], t[2]) for t in texts[:160]] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.quality_score for r in quality.with_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(scored) == 243 and all(0 <= s <= 1 for s in scored.values()) and scored[900] == scored[901]
    assert sum((scored[i] >= 0.3) == bool(q) for i, _, q in texts[160:]) >= 78
    assert quality.good_documents(docs.limit(0), labels.limit(0)).columns == docs.columns


def test_toxicity(spark):
    rude = lambda: f"{PROSE(40)} nastyword{PROSE(1)} {PROSE(40)}"
    texts = [(i, PROSE(80) if i % 4 else rude(), "en" if i % 8 else None, int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([t[:3] for t in texts] + [(900, None, "xx"), (901, "", "en"), (902, "word " * 250_000 + "nastywordab", "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(t[0], t[3]) for t in texts[:300]], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.with_toxicity(docs, *toxicity.fit_toxicity(docs, labels)).collect()}
    assert sum(scored[i].toxic == bool(x) for i, _, _, x in texts[300:]) >= 97
    assert scored[902].toxic and not scored[900].toxic and scored[900].toxicity == scored[901].toxicity


def test_all_labels_are_learnt(spark):
    """Only texts beyond the first ``max_rows`` hold the second rude word, or digits alone."""
    ids = [r.id for r in spark.range(3000).orderBy(F.xxhash64("id")).collect()]
    rude = lambda n: f"{PROSE(30)} {'otherslur' if n >= 100 else 'nastyword'} {PROSE(30)}"
    poor = lambda n: "0123 4567 89 " * 30 if n >= 100 else PROSE(60).upper().replace(" ", "!! ")
    for label, bad, fit in (("toxic", rude, lambda *a: toxicity.fit_toxicity(*a)[0]), ("quality", poor, quality.fit_quality)):
        mark = lambda n: int((n % 3 == 0) == (label == "toxic"))
        docs = spark.createDataFrame([(i, PROSE(60) if n % 3 else bad(n), "en") for n, i in enumerate(ids)], "doc_id long, text string, lang string")
        labels = spark.createDataFrame([(i, mark(n)) for n, i in enumerate(ids)], f"doc_id long, {label} int")
        model = fit(docs.repartition(3), labels, 100)
        right = sum((model.score([(PROSE(60) if n % 3 else bad(n)).encode()])[0] >= 0.5) == mark(n) for n in range(300, 360))
        assert right >= 57, (label, right)


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, b"big" if i % 3 == 0 else b"%d" % (i % 500) if i % 3 == 1 else None, "x") for i in range(3000)]
    placed = shards.balanced_shards(spark.createDataFrame(rows, "row long, hub binary, slot string"), 7).collect()
    slots, hubs = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        hubs[r.hub and bytes(r.hub)].add(r.shard)
    assert sorted(r.row for r in placed) == list(range(3000))
    assert {len(s) for s in slots.values()} <= {3000 // 7, 3000 // 7 + 1} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    small = [len(s) for h, s in hubs.items() if h not in (None, b"big")]
    assert sum(n == 1 for n in small) > 0.6 * len(small)
    assert shards.balanced_shards(spark.createDataFrame([], "row long, hub binary"), 7).count() == 0
    names = ["to", "links", "held", "rest", "place", "all"]  # also used inside
    clash = spark.createDataFrame([(i, b"h", *range(i, i + 6)) for i in range(20)], f"row long, hub binary, {', '.join(f'{n} int' for n in names)}")
    placed = shards.balanced_shards(clash, 3)
    assert placed.columns == ["row", "hub", *names, "shard", "slot"]
    assert sorted(tuple(r)[2:8] for r in placed.collect()) == [tuple(range(i, i + 6)) for i in range(20)]


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    texts = [PROSE(RNG.choice([1, 30, 200, 2500])) for _ in range(90)] + ["", None, "a <|endoftext|> b", "é\n\n  x\t", "z" * 9000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    pieces = packing.pack(docs, path, merge=2, keep_ids=True).collect()
    by_doc, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        windows[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids, at = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(p.ids)
            assert bytes(p.ids) == ids[at:at + p.length].tobytes()
            at += p.length
        assert at == len(ids)
    padding = Counter()
    for pieces in windows.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
        padding["all"] += 0 if at & at - 1 == 0 else 2048 - at
    assert padding["all"] < 0.01 * 2048 * len(windows)
    assert packing.pack(docs.limit(0), path).count() == 0
