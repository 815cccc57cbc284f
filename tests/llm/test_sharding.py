import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import frame, rows
from widecell.llm.sharding import shard_digests, shuffled_rows, write_shards


@pytest.mark.parametrize("bucket_bytes", [1 << 25, 2000])
def test_every_row_gets_a_slot_of_its_own_in_equal_shards(spark, tmp_path, bucket_bytes):
    data = rows()
    stored = write_shards(frame(spark, data), str(tmp_path / "shards"), 7, bucket_bytes=bucket_bytes)
    assert Counter((r.row.doc_id, r.text) for r in stored.collect()) == Counter((r[0], r[1]) for r in data)
    slots = defaultdict(list)
    for r in shard_digests(stored).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = {len(s) for s in slots.values()}
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    told = {r.doc_id: (r["size"], r.text_crc32) for r in shard_digests(stored).collect()}
    assert told == {r[0]: (len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in data}


def test_the_order_follows_from_the_seed_and_is_not_that_of_the_input(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "CAST(id AS string) AS text")

    def order(seed, parts):
        dealt = shuffled_rows(docs.repartition(parts), 4, seed=seed, bucket_bytes=9000).orderBy("shard", "slot")
        return [int(r.text) for r in dealt.collect()]

    first = order(1, 3)
    assert first == order(1, 5) != order(2, 3)
    # In a random order half of all neighbours ascend, and every shard draws from the whole range.
    assert 1800 < sum(a < b for a, b in zip(first, first[1:])) < 2200
    assert all(1800 < sum(first[at : at + 1000]) / 1000 < 2200 for at in range(0, 4000, 1000))


def test_repeated_rows_that_outgrow_a_bucket_and_an_empty_table(spark, tmp_path):
    docs = spark.range(3000).selectExpr("1L AS doc_id", "'same text' AS text", "id AS row", "id AS shard")
    dealt = write_shards(docs, str(tmp_path / "same"), 4, bucket_bytes=1000)
    assert sorted(r.row.row for r in dealt.collect()) == list(range(3000))
    assert dealt.groupBy("shard").count().where("count <> 750").count() == 0
    assert write_shards(docs.limit(0), str(tmp_path / "none"), 4).collect() == []
    few = write_shards(docs.limit(2), str(tmp_path / "few"), 4)
    assert [r.slot for r in few.collect()] == [0, 0]
