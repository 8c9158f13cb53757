"""The whole pipeline on documents made up for this test."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_keeps_one_clean_copy_of_every_good_text(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n)) + "."
    junk = lambda n: " ".join(rng.choices(["$$$", "###", "CLICK", "!!!", "0000"], k=n))
    good, poor = {i: prose(rng.randint(40, 300)) for i in range(200)}, {i: junk(rng.randint(40, 300)) for i in range(200, 300)}
    question = prose(20)
    # Made-up password; the copy has the id of a text of its own.
    extra = [(400, f"{prose(60)} password=7c1f09ab3d52e8f641 {prose(60)}"), (401, f"{prose(50)} {question} {prose(50)}"),
             (5, good[9]), (9, good[9]), (None, prose(80))]
    rows = [(i, t, "en", "web", "mine") for i, t in [*good.items(), *poor.items(), *extra]]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, label string").write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(300)], "doc_id long, quality int").write.parquet(folder + "/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    own, texts = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        texts[p.doc_id, p.doc_tokens].append(np.frombuffer(p.ids, "<u4"))
    kept = [t for ids in texts.values() for t in own.decode(np.concatenate(ids), skip_special_tokens=False).split(own.id_to_token(1)) if t]
    assert len(kept) == len(set(kept))
    assert {*good.values(), extra[-1][1]} - set(kept) == set() and not set(poor.values()) & set(kept)
    (other,) = set(kept) - {*good.values(), extra[-1][1]}
    assert other == extra[0][1].replace("7c1f09ab3d52e8f641", "[SECRET]")
