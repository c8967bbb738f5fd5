"""The dataset manifest against plain hashing of rows made up for the test."""

import hashlib

from pyspark.sql import functions as F

from branchlytics.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree int"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def tree(digests):
    """The root, and each leaf's siblings by level."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    proofs = []
    for place in range(len(digests)):
        proof = []
        for nodes in levels[:-1]:
            run = place // 8 * 8
            proof.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 8])))
            place //= 8
        proofs.append(proof)
    return levels[-1][0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [tree([leaf(r) for r in sorted(groups[n], key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf(r)))]) for n in names]
    root, above = tree([t[0] for t in trees])
    found = []
    for name, (subroot, proofs), rest in zip(names, trees, above):
        for row, proof in zip(sorted(groups[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf(r))), proofs):
            found.append((row["doc_id"], leaf(row), subroot, root, proof + rest))
    return sorted(found, key=str)


def check(spark, rows):
    docs = spark.createDataFrame([(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], "mine", 7) for r in rows], DOCS).repartition(3)
    found = manifest.merkle_manifest(docs, presented={"text": F.upper("text")})
    found = found.withColumns({"good": manifest.folded(F.col("leaf"), F.col("proof")), "other": manifest.folded(F.col("presented"), F.col("proof"))}).collect()
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found), key=str)
    assert got == expected(rows)
    assert all(r.good == r.root and (r.other == r.root) == (r.leaf == r.presented) for r in found)
    return found


def row(number, lang, text="a text"):
    return {"doc_id": number, "text": text, "lang": lang, "source": None if number and number % 3 else "web", "n_chars": len(text or "")}


def test_groups_over_several_stretches(spark):
    sizes = {"en": 4097 + 9, "de": 64, "é": 8, "z": 1, None: 9, "fr": 65}
    rows = [row(i * 10, lang, f"text {i}") for lang, size in sizes.items() for i in range(size)]
    check(spark, rows)


def test_odd_rows_and_many_groups(spark):
    rows = [row(1, "en", None), row(2, "en", ""), row(3, "en", "ä" * 100_000), row(4, "", "x"), row(5, "en"), row(5, "en"), row(5, "en", "THE SAME")]
    found = check(spark, rows + [row(i, f"group {i}") for i in range(80)])
    assert {r.doc_id for r in found if r.leaf == r.presented} == {1, 2, 5}


def test_small_tables(spark):
    only = check(spark, [row(1, None)])[0]
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert manifest.merkle_manifest(spark.createDataFrame([], DOCS)).count() == 0
