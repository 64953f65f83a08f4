import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmlake.llm import queries
from firmlake.llm.sharding import assign_shards, jump_hash
from tests.llm.corpus import make_df, with_colliding_columns


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    expected = [reference_jump_hash(key % 2**64, num_shards) for key in keys]
    assert jump_hash(np.array(keys, np.int64), num_shards).tolist() == expected


def test_adding_shard_rebalances_evenly_and_only_moves_keys_to_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**63, 250_000)
    before = jump_hash(keys, 24)
    after = jump_hash(keys, 25)
    assert set(after[before != after]) == {24}
    assert np.bincount(after) == pytest.approx(10_000, rel=0.05)


def test_assigns_slot_to_every_document(spark, sample_dir, sample_documents):
    rows = queries.document_shards(spark, sample_dir).collect()
    encoded = {doc["doc_id"]: doc["text"].encode() for doc in sample_documents}
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded.items()
    )
    assert {row.shard for row in rows} == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) for row in rows)
    assert_contiguous_slots(rows)


def test_colocates_null_and_duplicate_keys_and_preserves_other_columns(spark):
    rows = [
        (None, "a"),
        (None, None),
        *[(7, "same")] * 40,
        *((n, "") for n in range(100, 160)),
    ]
    sharded = assign_shards(
        with_colliding_columns(make_df(spark, rows)), "doc_id", 3
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in sharded}) == 62
    assert {(row.key, row.stripe, row["a.b"]) for row in sharded} == {("mine",) * 3}
    assert_contiguous_slots(sharded)


def test_rejects_shard_count_below_one(spark):
    with pytest.raises(ValueError, match="shards"):
        assign_shards(make_df(spark, []), "doc_id", 0)
