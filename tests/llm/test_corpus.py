"""The corpus operators against plain Python on small rows, which are all made up for these tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopfloor.llm import embeddings, exact_dedup, graph, language, packing, pieces, repeats, secrets, sharding, simhash, toxicity
from shopfloor.session import materialize, new_work_dir

SCHEMA = "doc_id long, text string, lang string, row string, digest string"
LONG = " ".join(f"w{i % 97}x{i % 89}" for i in range(3000))
TEXTS = [None, "", "  \n", "One two three four", "one  TWO three\tfour", "Onetwothreefour", LONG, LONG + " end", "é ß ñ", "a"]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "en", None, "x") for i, t in enumerate(texts)], SCHEMA)


def test_simhash_groups_match_all_pairs(spark):
    table = docs(spark)
    # The second run sends every shared block over middle values instead of pairs.
    for dense in (simhash.DENSE_ROWS, 1):
        found = {r.doc_id: r for r in simhash.near_duplicates(table, dense_rows=dense).collect()}
        prints = [int(found[i].fingerprint, 16) for i in range(len(TEXTS))]
        group = list(range(len(TEXTS)))
        for _ in TEXTS:
            group = [min(g for g, q in zip(group, prints, strict=True) if (p ^ q).bit_count() <= 3) for p in prints]
        assert [found[i].component_id for i in range(len(TEXTS))] == group
        assert prints[0] == prints[1] == 0 and prints[3] == prints[4]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # Copies without an id, a group without any id, and near copies that share an id.
    rows = [(None, "a b c d e"), (3, "a b c d e"), (None, "x y z"), (None, "x y z"), (5, LONG), (5, LONG + " end"), (9, LONG), (7, "other words here")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.doc_id for r in kept) == {3: 1, None: 2, 5: 1, 7: 1}


def test_a_large_star_is_one_component_found_by_several_tasks(spark):
    edges = spark.range(1, 3000).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b")).unionByName(spark.createDataFrame([(5000, 2999), (7000, 6000)], "a long, b long"))
    found = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert found == {**dict.fromkeys([*range(3000), 5000], 0), 6000: 6000, 7000: 6000}
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would merge the small partitions
    try:
        tasks = graph.dealt_edges(edges.select(F.col("a").alias("b"), F.col("b").alias("a"))).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks > 2


def test_places_hold_after_letters_that_change_length(spark):
    # Made-up model: "bad" is toxic, and each language knows one word.
    model = toxicity.ToxicityModel({"bad": 9.0}, {}, 1.0, 1.0)
    text = "İİİ İstanbul is bad here"
    judged = docs(spark, [text]).select(toxicity.toxicity(F.col("text"), model).alias("t")).first().t
    assert judged.passages == f"{text.index('bad')}:{text.index('bad') + 3}"


def test_scripts_rule_out_languages(spark):
    texts = docs(spark, ["one two three", "four five six"] * 3).unionByName(docs(spark, ["раз два три", "пять шесть"] * 3).withColumn("lang", F.lit("ru")))
    model = language.fit(texts)
    scores = language.WordScorer(model).scores(["neverseen", "незнакомо"])
    assert model.languages == ["en", "ru"] and scores[0, 1] < -100 and scores[1, 0] < -100


def test_exact_duplicates_keep_the_longest_even_if_digests_clash(spark):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in TEXTS]
    want = [max((len(u or ""), -j) for j, u in enumerate(TEXTS) if plain[j] == p) for p in plain]
    for digest in (exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 0)):
        found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs(spark), digest=digest).collect()}
        assert [found[i].keep_id for i in range(len(TEXTS))] == [-j for _, j in want]
        assert [found[i].group_size for i in range(len(TEXTS))] == [plain.count(p) for p in plain]
    assert exact_dedup.drop_exact_duplicates(docs(spark)).count() == len(set(plain))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_duplicates_are_remembered_from_call_to_call(spark, digest):
    state, seen = new_work_dir(spark, "test-state"), []
    for call in ([(5, "a b"), (6, "c"), (7, None)], [(1, "ab"), (2, "a  b"), (3, "d"), (8, "")], [(4, "c"), (9, "ab"), (10, "e f"), (11, "ef")]):
        seen += call
        found = exact_dedup.exact_duplicates(spark.createDataFrame(call, "doc_id long, text string"), digest=digest, state_dir=state)
        plain = lambda text: (text or "").replace(" ", "")
        for r in found.collect():
            group = [(-len(t or ""), i) for i, t in seen if plain(t) == plain(dict(seen)[r.doc_id])]
            assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), min(group)[1] == r.doc_id)
        assert found.count() == len(call)


def test_repeated_windows_are_removed_everywhere(spark):
    texts = [*TEXTS, "a b c d e f g", "x c d e f y", "z z z z z z z", None]
    words = [(t or "").encode().split() for t in texts]
    times = Counter(tuple(w[i : i + 4]) for w in words for i in range(len(w) - 3))
    for crowded in (repeats.CROWDED, 0):
        found = {r.row.doc_id: r for r in repeats.remove_repeats(docs(spark, texts), window=4, crowded=crowded).collect()}
        for i, own in enumerate(words):
            gone = {j + k for j in range(len(own) - 3) if times[tuple(own[j : j + 4])] > 1 for k in range(4)}
            assert found[i].kept == b" ".join(w for j, w in enumerate(own) if j not in gone).decode()
            assert (found[i].n_words, found[i].n_removed) == (len(own), len(gone))


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    texts = [None, "", "é password = 'abcDEF123456' x", "token: short", "AKIA" + "Q1" * 8 + " 0123456789abcdef", "plain words"]
    found = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in secrets.secret_spans(docs(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: [("assign", 2, 26)], 3: [], 4: [("access", 0, 20), ("hex", 21, 37)], 5: []}
    sized = docs(spark, texts).withColumn("size", F.coalesce(F.length("text"), F.lit(0)))
    redacted = secrets.redact(sized, length_col="size").collect()
    assert all(r["size"] == len(r.text or "") for r in redacted)
    clean = {r.doc_id: r.text for r in redacted}
    assert clean == {0: None, 1: "", 2: "é [secret]' x", 3: "token: short", 4: "[secret] [secret]", 5: "plain words"}


def test_random_keys_are_found_among_ordinary_strings(spark):
    # Made-up keys of three encodings, 20 to 64 characters long.
    rng = np.random.default_rng(3)
    alphabets = [secrets.ENCODINGS[i][1] for i in (2, 4, 5)]
    keys = ["".join(rng.choice(list(letters), n)) for letters in alphabets for n in range(20, 65) for _ in range(4)]
    parts = ["customer", "Order", "backup", "2024", "report", "Versicherung", "page", "thumbnail", "Index", "12", "gouvernement", "settings"]
    ordinary = ["-".join(rng.choice(parts, 4)) + "_summary" for _ in range(500)] + ["".join(rng.choice(parts, 5)) for _ in range(500)]
    ordinary += ["-" * 30, "abcdefghijklmnopqrstuvwxyz", "01234567890123456789", "Donaudampfschifffahrtsgesellschaft", "a1" * 15, "A" * 5000]
    found = {r.row.doc_id: [s.kind for s in r.spans] for r in secrets.secret_spans(docs(spark, [f"see {t} here" for t in keys + ordinary])).collect()}
    assert sum(found[i] == ["random"] for i in range(len(keys))) >= 0.98 * len(keys)
    assert sum(map(bool, (found[i] for i in range(len(keys), len(found))))) <= 0.01 * len(ordinary)


def test_chances_of_random_strings_are_evenly_spread(spark):
    rng = np.random.default_rng(5)
    for _, letters in secrets.ENCODINGS:
        rows = [("".join(rng.choice(list(letters), n)),) for n in (20, 30, 50) for _ in range(400)]
        chances = [r[0] for r in spark.createDataFrame(rows, "t string").select(secrets.randomness(F.col("t"))).collect()]
        # The tests' statistics are only roughly normal, so the spread is only roughly even.
        assert np.mean(np.array(chances) <= 0.01) < 0.04
        assert all(abs(np.mean(np.array(chances) <= level) - level) < 0.1 for level in (0.05, 0.25, 0.5, 0.75))


def test_known_forms_match_a_plain_search(spark):
    # Made-up credentials between letters, marks and signs outside the basic plane.
    rng = np.random.default_rng(8)
    bits = ["password", "Secret", "API_key", "apikey", '"', "'", " ", "=", ":", "AKIA", "Q7X2" * 4, "0af3" * 4, "zz", "é", "🙂", "\n", "-", "abcDEF12"]
    texts = ["".join(rng.choice(bits, 40)) for _ in range(400)]

    def plain(text):
        spans = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])

    found = {r.row.doc_id: [(s.start, s.order, s.end) for s in r.base] for r in secrets.secret_spans(docs(spark, texts)).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_packing_respects_every_capacity():
    rng = np.random.default_rng(1)
    length = rng.integers(1, 100, 500).astype(float)
    sizes, capacity = np.stack([length, np.ones(500), length**2], axis=1), np.array([100.0, 5.0, 6000.0])
    sizes = sizes[sizes[:, 2] <= 6000]
    for rule in ("norm", "dot"):
        bins, _ = packing.best_fit(sizes, capacity, np.array([1.0, 0.1, 0.1]), rule)
        assert all((sizes[bins == b].sum(axis=0) <= capacity).all() for b in set(bins))


def test_pieces_cover_each_text_and_sequences_have_no_gaps(spark):
    cut = packing.token_pieces(docs(spark).select("doc_id", "text"), max_tokens=512)
    # A column that has the name of a new one gives way.
    rows = packing.pack(cut.select("row.doc_id", "piece", "start", "length", F.lit("x").alias("offset")), max_tokens=512).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512


def test_word_ids_do_not_depend_on_earlier_texts():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        coder = packing.WordIds(file.read())
    # The second batch holds words of the first with marks behind them.
    for text in ("“word” » wait… 🙂 10€ Straße İ \u0958 word", "“word”, », (wait…) wait…) 🙂! 10€. Straße, İ, \u0958. Word's word...", "“Word”! ”, word,"):
        assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_shards_are_equal_and_hold_every_row(spark):
    rows = sharding.shuffled_shards(docs(spark), 3, bucket_bytes=100).collect()
    assert sorted(r.row.doc_id for r in rows) == list(range(len(TEXTS)))
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_shard_places_do_not_depend_on_arrival(spark):
    table = docs(spark, [f"text {i}" for i in range(150)])
    placed = lambda rows: {r.row.doc_id: (r.shard, r.slot) for r in sharding.shuffled_shards(rows, 3, bucket_bytes=60).collect()}
    first = placed(table.repartition(7))
    assert first == placed(table.orderBy(F.desc("doc_id"))) and len(set(first.values())) == 150
    assert [first[i] for i in range(150)] != sorted(first.values())


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 8))
    x = np.concatenate([base, base + rng.normal(size=base.shape) * 0.1, base * 2, base[:1].repeat(20, axis=0) + rng.normal(size=(20, 8)) * 0.01])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=10).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for _ in x:
        label = np.array([label[row].min() for row in near])
    assert [found[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(x))] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (100, 101, 102))


def test_vectors_without_an_id_are_linked_too(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.01]), (7, [0.0, 1.0]), (None, [0.01, 1.0])]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=2)
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == {(None, 1, None): 2, (7, 1, 7): 1, (None, 1, 7): 1}


def test_piece_ids_equal_the_models_own(spark):
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_file=pieces.default_model())
    # Marks beside letters, raised digits and characters outside the vocabulary.
    texts = [*TEXTS, "one,two.Three!", "x²., a².b", "  a  b ", "日本語。abc", "🙂a🙂", "a1b22c", "x" * 5000]
    rows = docs(spark, texts).select("doc_id", "text", pieces.piece_ids(F.col("text")).alias("ids")).withColumn("back", pieces.piece_text(F.col("ids"))).collect()
    for r in rows:
        assert bytes(r.ids or b"") == np.array(own.encode(r.text or ""), dtype="<u4").tobytes()
        assert r.back == (r.text or "")


def test_mixed_text_is_labelled_by_span():
    scores = np.log(np.array([[0.9, 0.1]] * 20 + [[0.1, 0.9]] * 20))
    assert language.best_path(scores, switch=5.0).tolist() == [0] * 20 + [1] * 20
    assert set(language.best_path(scores, switch=100.0).tolist()) in ({0}, {1})


def test_texts_without_a_letter_have_no_language(spark):
    model = language.fit(docs(spark, ["one two three"] * 3))
    told = docs(spark, [None, "", "12 ½ ²!", "two"]).select("doc_id", language.language(F.col("text"), model).alias("told"))
    assert {r.doc_id: r.told.lang for r in told.collect()} == {0: "und", 1: "und", 2: "und", 3: "en"}


def test_toxic_segments_match_a_search_over_all_runs():
    rng = np.random.default_rng(3)
    for _ in range(50):
        s = rng.integers(-4, 5, 12).astype(float)
        best = max((s[i:j].sum() for i in range(12) for j in range(i + 1, 13)), default=0)
        found = toxicity.best_segments(s)
        assert max((x[2] for x in found), default=0) == max(best, 0)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:], strict=False))


def test_held_out_accuracy(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    told = toxicity.document_toxicity(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id").toPandas()
    assert (told["predicted"] == told["toxic"]).mean() > 0.95
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    told = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(truth, "doc_id").toPandas()
    assert (told["lang_pred"] == told["lang"]).mean() > 0.95


@pytest.mark.parametrize("operator", [simhash.near_duplicates, exact_dedup.exact_duplicates, repeats.remove_repeats, secrets.redact])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(docs(spark).where("false")).count() == 0


def test_few_near_copies_go_without_a_shuffle_of_the_texts(spark):
    # Made-up texts: eight different ones and a copy.
    rows = [(i, f"{word} tells a story of its own about {word} and more {word}") for i, word in enumerate("ant bee cat dog eel fox gnu hen hen".split())]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) == list(range(8))


def test_whole_texts_go_to_python_in_small_batches(spark, tmp_path, monkeypatch):
    sizes = {}

    def watched(df, purpose="intermediate"):
        sizes[purpose] = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        return materialize(df, purpose)

    monkeypatch.setattr(corpus_pipeline, "materialize", watched)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    # Made-up texts, every other one marked as toxic for the test.
    docs = spark.range(40).selectExpr("id AS doc_id", "concat(if(id % 2 = 0, 'vile ', 'kind '), 'words number ', id) AS text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(40).selectExpr("id AS doc_id", "cast(id % 2 = 0 AS int) AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    assert set(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).columns) == {"doc_id", "text"}
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == 40
    assert set(sizes) == {"not-toxic", "pieces", "sequences"} and max(sizes.values()) <= 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
