"""Passages that very many texts share, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from segmint.llm import repeats


@pytest.mark.parametrize("all_places", [True, False])
@pytest.mark.parametrize("limit", [3, 1 << 15])
def test_tasks_settle_common_passages_and_lose_none(monkeypatch, all_places, limit):
    monkeypatch.setattr(repeats.Common, "LIMIT", limit)
    rng = np.random.default_rng(limit + all_places)
    for _ in range(40):
        n = int(rng.integers(1, 400))
        hashes = np.where(rng.random(n) < 0.4, 7, rng.integers(10, 200, n)).astype(np.uint64)  # 7 is very common
        doc_ids = rng.integers(0, 60, n)
        keys, starts = doc_ids + 1_000_000, rng.integers(0, 40, n)
        hashes = hashes * np.uint64(64) + (starts % 2).astype(np.uint64)
        _, once = np.unique(np.column_stack([doc_ids, starts]), axis=0, return_index=True)  # a place has one hash
        mixed = rng.permutation(once)
        hashes, doc_ids, keys, starts = (x[mixed] for x in (hashes, doc_ids, keys, starts))
        hashes, doc_ids, keys, starts = (np.append(x, x[:5]) for x in (hashes, doc_ids, keys, starts))  # equal rows
        rows = []
        for task in np.array_split(np.arange(len(hashes)), 3):
            common = repeats.Common()
            rows += [repeats._sent(hashes[at], doc_ids[at], keys[at], starts[at], common, all_places) for at in np.array_split(task, 6)]
        sent = pa.Table.from_batches(rows)
        if limit > 3 and len(once) > 250:
            per_block = Counter(h for h, later in zip(sent["hash"].to_pylist(), sent["later"].to_pylist()) if not later)
            assert max(per_block.values()) < 20
        ordered = sent.sort_by([("hash", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        found = {(r["key"], r["start"]) for b in repeats._scan(ordered.combine_chunks().to_batches(max_chunksize=7), all_places) for r in b.to_pylist()}
        places = {}
        for h, k, s in zip(hashes.tolist(), keys.tolist(), starts.tolist()):
            places.setdefault(h, set()).add((k, s))
        expected = {p for some in places.values() for p in some if len(some) > 1 and (all_places or p != min(some))}
        # Equal rows may count as repeats of each other while places are only being narrowed down.
        equal = set(zip(keys[-5:].tolist(), starts[-5:].tolist())) if all_places else set()
        assert expected <= found <= expected | equal
