"""The filter audit against running every order of the filters one document at a time."""

import math
import re
from itertools import permutations

from shopfloor.llm import filter_audit

PROSE = " ".join(f"word{i}" for i in range(60))
# Made-up texts that fail no filter, one, or several.
TEXTS = [
    None, "", PROSE, PROSE, PROSE + " #", "a b\tc", "word " * 80, PROSE.upper(), PROSE.upper() + " 100%", PROSE + " end", PROSE, " ".join(["x"] * 60),
    " \n ", "", ("A" + "b" * 19 + " ") * 60, PROSE + " #", " ".join(f"{i}É" for i in range(50)), "a b\tc",
]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_by(rows):
    """Letters of the filters that each row fails."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and i < doc_id for i, t, _ in rows),
        }
        out.append({f for f, failing in fails.items() if failing})
    return out


def expected(rows, labels):
    failed, wanted = failed_by(rows), {}
    for part in {source or "" for _, _, source in rows}:
        own = [(f, labels.get(i, (0, 0))) for (i, _, source), f in zip(rows, failed, strict=True) if (source or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                total[f] += len(gone)
                wanted[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in own) - len(gone), sum(r[0] == {f} for r in own),
                    sum(good == 1 for _, (good, _) in gone), sum(toxic == 1 for _, (_, toxic) in gone), f,
                ]
        for key, row in wanted.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    return wanted


def test_audit_matches_running_every_order(spark, tmp_path):
    rows = [(i * 7 % 19, t, [None, "", "one", "two"][i % 4]) for i, t in enumerate(TEXTS)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 25, 2)} | {5: (1, None), 7: (None, 1)}
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, part string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = filter_audit.document_filter_audit(spark, str(tmp_path)).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in found} == expected(rows, labels)
    assert len(found) == 3 * 600


def test_repeated_rows_are_copies_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(None, "x"), (None, "x"), (2, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for table, removed in ((docs, {2}), (docs.where("false"), set())):
        failures = filter_audit.failures_with_copies(table, labels, [], filter_audit.F.lit("all"))
        assert {r.removed for r in filter_audit.audit_filters(failures, "E").collect()} == removed


def test_every_edge_counts_the_orders_through_it():
    reaching, leaving = filter_audit.count_paths(4)
    assert reaching[-1] == leaving[0] == math.factorial(4)
    assert sum(reaching[s] * leaving[s | 4] for s in range(16) if not s & 4) == math.factorial(4)
