"""Shards: equal numbers, gapless slots, and linked documents together."""

from collections import Counter, defaultdict

from pluvio.llm.sharding import balanced_shards


def sharded(spark, links, shards=8):
    rows = balanced_shards(spark.createDataFrame(list(enumerate(links)), "doc_id long, link long"), shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(links)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(links)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    groups = defaultdict(Counter)
    for r in rows:
        groups[r.link][r.shard] += 1
    return groups


def test_linked_documents_stay_together(spark):
    links = [i // 2 for i in range(200)] + [500 + i // 10 for i in range(200)] + [700] * 60 + [1000 + i for i in range(540)]
    groups = sharded(spark, links)
    split = [link for link, shards in groups.items() if len(shards) > 1]
    assert len(split) <= 2


def test_a_group_larger_than_a_shard_fills_few_shards(spark):
    groups = sharded(spark, [1] * 400 + [i for i in range(10, 610)])
    assert len(groups[1]) <= 5 and max(groups[1].values()) > 80


def test_odd_tables(spark):
    assert len(sharded(spark, [1] * 50)[1]) == 8
    assert len(sharded(spark, [None, None, 3])) == 2
    sharded(spark, [])
