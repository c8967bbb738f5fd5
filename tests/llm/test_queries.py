"""The whole-table queries against a few lines of plain Python each."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from branchlytics.llm import queries
from test_manifest import expected, leaf
from test_negatives import plain


@pytest.fixture(scope="module")
def docs(sf_tiny):
    return {r["doc_id"]: r for r in pq.read_table(os.path.join(sf_tiny, "documents.parquet")).to_pylist()}


def crc(value) -> int:
    return zlib.crc32(str(value).encode())


def test_manifest_finds_changed_documents(spark, sf_tiny, docs):
    want = {r[0]: r for r in expected(list(docs.values()))}
    found = queries.documents_manifest(spark, sf_tiny).collect()
    assert len(found) == len(want)
    for r in found:
        _, digest, subroot, root, proof = want[r.doc_id]
        row, text = docs[r.doc_id], docs[r.doc_id]["text"]
        if crc(r.doc_id) % 3 == 0 and text is not None:
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        node = leaf({**row, "text": text})
        for before, after in proof:
            node = hashlib.sha256((before + node + after).encode()).hexdigest()
        siblings = "".join(a + b for a, b in proof)
        assert tuple(r) == (r.doc_id, digest, subroot, root, hashlib.sha256(siblings.encode()).hexdigest(), node, node == root)


def test_hard_negatives_of_moved_labels(spark, sf_tiny):
    rows = pq.read_table(os.path.join(sf_tiny, "embeddings.parquet")).to_pylist()
    moved = [(r["vec_id"], r["embedding"], r["label"] if r["label"] is None or r["vec_id"] % 7 else (r["label"] + 1) % 10) for r in rows]
    want = plain(moved, positives=5, k=5, every=100)
    assert sorted(map(tuple, queries.hard_negatives(spark, sf_tiny).collect())) == want and want


def test_shards_keep_equal_texts_together_and_balanced(spark, sf_tiny, docs):
    found, weight, slots, homes = queries.document_shards(spark, sf_tiny).collect(), Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        text = (docs[r.doc_id]["text"] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        weight[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert len(found) == len(docs) and set(weight) == set(range(8)) and max(map(len, homes.values())) == 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_addresses_in_whole_texts(spark, sf_tiny, docs):
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for r in queries.document_personal_data(spark, sf_tiny).collect():
        found = [m.span() for m in mail.finditer(docs[r.doc_id]["text"] or "")]
        listed = [tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s.startswith("email:")]
        assert r.n_email == len(found) and set(found) <= set(listed)


def test_toxicity_of_held_out_documents(spark, sf_tiny, docs):
    found = {r.doc_id: r for r in queries.document_toxicity(spark, sf_tiny).collect()}
    assert set(found) == set(docs)
    assert all(r.held_out == (crc(i) % 3 == 1) and r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1 for i, r in found.items())
