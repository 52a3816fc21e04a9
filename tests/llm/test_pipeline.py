"""The corpus pipeline stage by stage: what must go goes, clean documents stay. All texts are made up."""

import random

import pytest

import corpus_pipeline
from ledgerkit.sources.tables import table_path

ITEM = "how many red boats can cross the wide river before the sun sets over our old town"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """400 labelled documents, half of them with an insult, and some without a label."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ne", "ru", "sa", "to", "vi"], k=rng.randint(1, 4)))
    texts = {i: [word() for _ in range(60)] for i in range(400)}
    for i in range(1, 400, 2):
        texts[i][rng.randrange(60)] = rng.choice(["zworg", "quaxel", "blemf"])
    texts[1000] = texts[0]
    texts[1001] = texts[2][:30] + ["changed"] + texts[2][31:]
    texts[1002] = texts[1003] = [word() for _ in range(20)]
    texts[1002] = texts[1002] + ITEM.split() + texts[1002]
    texts[1003] = [word() for _ in range(20)] + ITEM.split()[:8] + texts[1003]
    texts[1004] = [word() for _ in range(30)] + ["quaxel"]
    rows = [(i, " ".join(t), "xx", "ab"[i % 3 == 0], 0) for i, t in texts.items()] + [(1005, None, None, None, None), (1006, "", None, "a", 0)]
    base = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(table_path(base, "documents"))
    spark.createDataFrame([(i, 1, i % 2) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(table_path(base, "labels"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(table_path(base, "benchmark"))
    return base


def test_stages(spark, warehouse, tmp_path):
    docs, ids, columns = spark.read.parquet(table_path(warehouse, "documents")), [], []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, warehouse).write.parquet(str(tmp_path / str(n)))
        docs = spark.read.parquet(str(tmp_path / str(n)))
        ids.append([r["doc_id"] for r in docs.select("doc_id").collect()])
        columns.append(docs.columns)
    assert columns[:4] == [["doc_id", "text", "lang", "source", "n_chars"]] * 4
    tolerable, distinct, clean, mixed, sharded = ids
    assert sorted(tolerable) == [*range(0, 400, 2), 1000, 1001, 1002, 1003, 1005, 1006]
    gone = set(tolerable) - set(distinct)
    assert len(gone) == 2 and len(gone & {0, 1000}) == len(gone & {2, 1001}) == 1 and len(distinct) == len(tolerable) - 2
    assert set(distinct) - set(clean) == {1002} and len(clean) == len(distinct) - 1
    assert set(mixed) <= set(clean) and max(map(mixed.count, set(mixed))) <= 3 and len(mixed) > 0.8 * len(clean)
    sizes = [r["count"] for r in docs.groupBy("shard").count().collect()]
    assert sorted(sharded) == sorted(mixed) and len(sizes) == 8 and max(sizes) - min(sizes) <= 1


def test_empty_corpus(spark, warehouse, tmp_path):
    base = str(tmp_path / "empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(table_path(warehouse, name)).limit(0).write.parquet(table_path(base, name))
    assert corpus_pipeline.run(spark, base).count() == 0
