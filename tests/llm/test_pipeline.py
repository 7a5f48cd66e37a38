"""The chained stages take out what each is there for, and leave the rest. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

SHARED = "All rights are with the makers of this page"
SOURCES = 12


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choices("abdegiklmnoprstuv", k=rng.randrange(3, 9))) for _ in range(3000)]
    texts = {i: " ".join(rng.choices(words, k=80)) for i in range(600)}
    toxic = {i for i in texts if i % 5 == 0}
    texts |= {i: f"{texts[i]} blockhead and nitwit" for i in toxic}
    items = [" ".join(rng.choices(words, k=30)) for _ in range(5)]
    copies = {1000 + i: texts[i] for i in range(1, 100) if i not in toxic}
    leaked = {2000 + i: f"{texts[i + 1]} {items[i % 5]}" for i in range(0, 50, 5)}
    with_line = [i for i in texts if i % 5 == 2]
    texts |= {i: f"{texts[i]}\n{SHARED}" for i in with_line} | copies | leaked
    rows = [(i, text, "en", f"site{i % SOURCES}", len(text)) for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(documents.columns) <= set(mixed.columns)
    kept = {r.doc_id: r.text for r in mixed.collect()}
    assert not toxic & set(kept) and not set(leaked) & set(kept)
    # The first document with the shared line keeps it, and so differs from its copy by more than a few words.
    assert {copy - 1000 for copy in copies if copy in kept and copy - 1000 in kept} <= {with_line[0]}
    assert sum(SHARED in text for text in kept.values()) <= 1
    assert {i % SOURCES for i in kept} == set(range(SOURCES))
    clean = set(range(600)) - toxic
    assert len(clean & set(kept)) > len(clean) / 2  # the mix takes less of some sources
