"""The manifest against a plain recursive tree of hashes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rfmlens.llm.manifest import checked_rows, folded, with_proofs

FIELDS = ("doc_id", "lang", "text")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, proofs):
    """Root of (digest, leaves below) nodes; adds each leaf's neighbours to ``proofs``."""
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for place, (_, below) in enumerate(run):
                for key in below:
                    proofs[key].append("".join(d for k, (d, _) in enumerate(run) if k != place))
            above.append((digest("".join(d for d, _ in run)), [key for _, below in run for key in below]))
        nodes = above
    return nodes[0]


def expected(rows):
    proofs, tops, subroot = {k: [] for k in range(len(rows))}, [], {}
    for lang in sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        own = sorted((k for k in range(len(rows)) if rows[k][1] == lang), key=lambda k: (rows[k][0] is not None, rows[k][0] or 0, leaf(rows[k])))
        tops.append(climb([(leaf(rows[k]), [k]) for k in own], proofs))
        subroot |= dict.fromkeys(own, tops[-1][0])
    root = climb(tops, proofs)[0]
    return sorted((leaf(r), subroot[k], root, digest("".join(proofs[k]))) for k, r in enumerate(rows))


# Made-up rows. Sizes put a lone leaf, a last run of one and several levels side by side; there are null ids and groups and repeated rows.
SHAPES = {
    "several": [(k, "en", f"text {k}") for k in range(600)] + [(k, "de", None if k % 3 else "é") for k in range(1000, 1065)] + [(5, None, ""), (None, "fr", "x"), (7, "xx", "y"), (7, "xx", "y"), (7, "xx", "z")],
    "one": [(1, "en", "alone")],
    "one group": [(k, None, "same") for k in range(9)],
    "many groups": [(k, f"l{k % 70}", str(k)) for k in range(150)],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_proofs_match_a_plain_tree(spark, shape):
    rows = SHAPES[shape]
    docs = spark.createDataFrame([(*r, "a", 1, "b") for r in rows], "doc_id long, lang string, text string, leaf string, n int, digest string").repartition(5)
    changed = docs.withColumn("now", F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    found = checked_rows(changed, {"text": "now"}, fields=FIELDS).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == expected(rows)
    intact = {leaf(r): r[0] is None or r[0] % 4 != 0 or r[2] is None for r in rows}
    assert all(r["verified"] == intact[r["leaf"]] == (r["folded_root"] == r["root"]) for r in found)


def test_a_proof_leads_to_its_group_and_the_root(spark):
    docs = spark.createDataFrame(SHAPES["several"], "doc_id long, lang string, text string")
    proofs = with_proofs(docs, fields=FIELDS)
    assert proofs.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert proofs.select("root").distinct().count() == 1


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert checked_rows(empty, {}, fields=FIELDS).count() == 0
