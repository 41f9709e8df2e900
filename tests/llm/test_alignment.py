"""Token alignment against a plain search over all token pairs; texts are made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from shopfloor.llm import alignment

TEXTS = [
    None, "", " ", "  two  spaces ", "plain words and words", "Straße, naïve café — 日本語 🙂!\nnext\tline ", "a\n b\n\n  c", "<|endoftext|> <s> </s> <unk>",
    "under▁score stays", "x" * 3000, "\x00odd\x1c \x85 signs", "plain words and words", "123456 3.14 they're I'll", "ﬁne ½ Ⅷ", "\n", "end\n", "​  x　 y",
]


def tokens(texts):
    """``(id, start, end)`` lists of both tokenizers for each text, encoded whole."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    file_a, file_b = alignment.default_files()
    a, b, alphabet = Tokenizer.from_file(file_a), SentencePieceProcessor(model_file=file_b), alignment.byte_alphabet()
    a.encode_special_tokens = True
    for text in texts:
        plain, both = (" " + (text or "")).encode(), []
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        whole = bool(text) and b"".join(parts_a) == plain == b"".join(parts_b)
        for ids, parts in ((ids_a, parts_a), (ids_b, parts_b)):
            at, own = 0, []
            for i, part in zip(ids, parts, strict=True):
                own.append((i, at, at + len(part)))
                at += len(part)
            both.append(own if whole else [])
        yield both


def expected(texts):
    links, groups = [], []
    for own_a, own_b in tokens(texts):
        links.append([(a, b) for a, s, e in own_a for b, t, f in own_b if s < f and t < e])
        shown, start = [], 0
        for end in sorted({e for _, _, e in own_a} & {e for _, _, e in own_b}):
            shown.append("|".join(",".join(str(i) for i, s, e in own if s >= start and e <= end) for own in (own_a, own_b)))
            start = end
        groups.append((len(own_a), len(own_b), len(shown), ";".join(shown)))
    held = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [
        (n_a, n_b, n, len(own), sum(held[p] == most[p[0]] for p in own), sum(held[p] for p in own), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for (n_a, n_b, n, g), own in zip(groups, links, strict=True)
    ]


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def test_documents_match_a_search_over_all_token_pairs(spark, tmp_path):
    # Repeated and missing ids stay rows of their own.
    ids = [None, 3, 3, *range(4, len(TEXTS) + 1)]
    rows = list(zip(ids, TEXTS, strict=True))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = Counter(tuple(r[c] for c in ("doc_id", *COLUMNS)) for r in alignment.aligned_documents(spark, str(tmp_path)).collect())
    assert found == Counter((i, *e) for i, e in zip(ids, expected(TEXTS), strict=True))


def test_rare_pairs_are_counted_like_common_ones(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    aligned = alignment.align_tokens(docs).select("row.doc_id", "pairs", "times")
    pairs = alignment.pair_counts(aligned, 32000)
    wanted = {i: e[4:6] for i, e in enumerate(expected(TEXTS)) if e[3]}
    for common in (1, 10, 10**6):
        totals = alignment.link_totals(aligned, pairs, "doc_id", common_pairs=common)
        assert {r.doc_id: (r.n_best, r.count_sum) for r in totals.collect()} == wanted


def test_groups_hold_the_ids_of_whole_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    found = {r.doc_id: [g.split("|") for g in r.groups.split(";") if g] for r in alignment.align_tokens(docs).select("row.doc_id", "groups").collect()}
    rows = docs.collect()
    for r, both in zip(rows, tokens([r.text for r in rows]), strict=True):
        for side, own in enumerate(both):
            assert [int(i) for g in found[r.doc_id] for i in g[side].split(",")] == [i for i, _, _ in own]


def test_other_columns_travel_along(spark):
    docs = spark.createDataFrame([(1, "two words", 5, "x")], "doc_id long, text string, n_a long, groups string")
    row = alignment.align_tokens(docs).first()
    assert row["row"].asDict() == {"doc_id": 1, "n_a": 5, "groups": "x"} and row.n_a == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs).count() == 0


@pytest.mark.parametrize("limit", [1, 3])
def test_recent_values_keep_what_is_used(limit):
    from shopfloor.llm.recent import RecentValues

    seen = RecentValues(limit)
    for i in range(50):
        wanted = {"often", i}
        new = seen.missing(wanted)
        assert i in new and ("often" in new) == (i == 0)
        seen.learn((k, k) for k in new)
        assert all(seen.known[k] == k for k in wanted)
    assert len(seen.known) + len(seen.older) <= 2 * (limit + 2)
