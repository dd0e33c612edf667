"""Language, toxicity, near-duplicates, token counts, encoding and scores of documents.

All texts here are made up for the tests.
"""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marginkit.llm import bpe, language_id, minmax_dedup, mixing, pseudo_likelihood, token_counts, toxicity

ODD = [None, "", " \n\t ", "12 %% 7", "word", "x" * 30_000, "a b " * 5_000, "Σίσυφος é\u0301 <|endoftext|>ok"]


def documents(spark, texts, **extra):
    """Documents with an odd extra column named like a result."""
    rows = [(i, t, "en", f"s{i % 3}", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


@pytest.fixture(scope="module")
def word_bpe():
    with open(bpe.tokenizer_file(), encoding="utf-8") as f:
        spec = f.read()
    return bpe.WordBpe(spec), Tokenizer.from_str(spec)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abethin'srnd1!é", min_size=1, max_size=16), max_size=4))
def test_bpe_agrees_with_the_exact_encoder(word_bpe, chunks):
    own, library = word_bpe
    assert [t for c in own.chunk_tokens(chunks) for t in c] == library.encode(" ".join(chunks), add_special_tokens=False).ids


def test_bpe_whole_documents(spark, word_bpe):
    library = word_bpe[1]
    for row in bpe.encode_documents(documents(spark, ODD + ODD[3:5])).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert row["score"] == "old"


@settings(max_examples=200, deadline=None)
@given(st.text("ab'rs  \n1.é", max_size=60), st.lists(st.tuples(st.integers(0, 60), st.integers(0, 9), st.text("ab's \n1", max_size=6)), max_size=5))
def test_edited_counts_equal_a_full_recount(counter, text, edits):
    tree = token_counts.CountTree(text, counter)
    for at, length, new in edits:
        first, stop = min(at, len(text)), min(at + length, len(text))
        tree.edit(first, stop, new)
        text = text[:first] + new + text[stop:]
        assert tree.tokens == len(counter.encoding.encode_ordinary(text))


@pytest.fixture(scope="module")
def counter():
    with open(bpe.tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return token_counts.PieceCounter(f.read())


def test_counts_without_repeated_lines(spark):
    rows = token_counts.count_tokens(documents(spark, ["one two\nthree\none two\n", *ODD])).orderBy("doc_id").collect()
    assert (rows[0]["n_edits"], rows[0]["n_tokens"] > rows[0]["n_tokens_edited"]) == (1, True)
    assert rows[1]["n_tokens"] == rows[2]["n_tokens"] == 0


def test_later_edits_start_from_the_stored_trees(spark, counter, tmp_path):
    texts = ["one two\nthree don't", *ODD, "kept as it is", "one"]
    token_counts.count_trees(documents(spark, texts)).write.parquet(f"{tmp_path}/0")
    todo = [(0, [(4, 7, "2"), (0, 0, "so ")]), (1, [(0, 0, "new text")]), (2, [(5, 9, "x  y")]), (6, [(100, 29_000, " ")]), (7, [(-3, 10**6, "")]), (99, [(0, 1, "")])]
    now = dict(enumerate(texts))
    for load in range(2):  # the second load edits what the first one stored
        edits = spark.createDataFrame(todo, "doc_id long, edits array<struct<first: int, stop: int, new: string>>")
        stored = spark.read.parquet(f"{tmp_path}/{load}")
        token_counts.apply_edits(stored, edits).write.parquet(f"{tmp_path}/{load + 1}")
        for doc, own in todo[:-1]:
            for first, stop, new in own:
                text = now[doc] or ""
                now[doc] = text[: max(first, 0)] + new + text[max(stop, 0) :]
        rows = spark.read.parquet(f"{tmp_path}/{load + 1}").collect()
        assert {r["doc_id"]: r["text"] for r in rows} == now and len(rows) == len(texts)
        for r in rows:
            assert r["n_tokens"] == sum(r["tree"]["tokens"]) == len(counter.encoding.encode_ordinary(r["text"] or ""))
            assert sum(r["tree"]["characters"]) == len(r["text"] or "") and r["score"] == "old"


def near_duplicates_by_hand(texts):
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(len(s), r) for s, r in zip(sets, root)]


def test_near_duplicates_equal_a_full_comparison(spark):
    rng = random.Random(4)
    texts = [*ODD, "One two", "one  TWO", "one"]
    for _ in range(8):
        words = [f"w{rng.randrange(900)}" for _ in range(60)]
        for changes in (0, 0, 1, 2, 3, 9):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(60)] = "new"
            texts.append(" ".join(copy))
    found = minmax_dedup.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == near_duplicates_by_hand(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_one_row_stays_of_rows_loaded_twice(spark):
    docs = documents(spark, ["one two three four five six", "seven eight nine", "one two three four five six", None])
    kept = corpus_pipeline.one_of_each_group(spark, docs.union(docs), "")
    assert sorted(tuple(r) for r in kept.collect()) == sorted(tuple(r) for r in docs.where("doc_id != 2").collect())


def test_stragglers_of_a_large_group_join_it_only_by_a_true_link(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(120)]
    texts = []
    for changes in [1, 2, 3, 4, 5, 6] * 12:
        copy = list(words)
        for at in rng.sample(range(120), changes):
            copy[at] = f"new{len(texts)}"
        texts.append(" ".join(copy))
    docs = documents(spark, texts)
    groups = near_duplicates_by_hand(texts)
    assert len({root for _, root in groups}) > 3
    found = minmax_dedup.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == groups
    # rows that repeat an id without a text change no group
    again = minmax_dedup.near_duplicates(docs.select("doc_id", "text").union(docs.selectExpr("doc_id", "cast(null as string)")))
    assert {(r["doc_id"], r["component_id"]) for r in again.where("n_shingles > 0").collect()} == {(r["doc_id"], r["component_id"]) for r in found}


def test_languages(spark):
    rng = random.Random(1)
    speak = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(20))
    texts = [speak(p) for _ in range(30) for p in (["th", "ing", "and"], ["sch", "keit", "und"])]
    labelled = spark.createDataFrame([(t, ("en", "de")[i % 2]) for i, t in enumerate(texts)], "text string, lang string")
    models = language_id.learn_languages(labelled)
    asked = [speak(["th", "ing", "and"]), speak(["sch", "keit", "und"]), *ODD]
    rows = language_id.predict_languages(documents(spark, asked), models).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows][:6] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    nothing = language_id.predict_languages(documents(spark, asked), language_id.learn_languages(labelled.limit(0))).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_forward_algorithm_sums_all_segmentations():
    models = language_id.PieceModels(["x"], {"a": 1, "b": 2, "ab": 3}, np.array([[0.1], [0.2], [0.3], [0.4]]))
    assert np.exp(models.log_words(["ab", "aab", "c"]))[:, 0] == pytest.approx([0.46, 0.2 * 0.46, 0.1])


def test_runs_without_spaces_are_summed_whole():
    models = language_id.PieceModels(["x", "y"], {"a": 1, "b": 2, "ab": 3}, np.array([[0.1, 0.2], [0.2, 0.1], [0.3, 0.4], [0.4, 0.3]]))
    # each "ab" is one piece or two, and no other piece crosses its bounds
    whole = np.log([0.2 * 0.3 + 0.4, 0.1 * 0.4 + 0.3])
    for pairs in (2, 12, 13, 2_000):
        assert models.log_words(["ab" * pairs])[0] == pytest.approx(pairs * whole)


def test_oddity_of_texts_in_other_scripts(spark):
    """Texts in a language that was not learned leave the pipeline; own columns named like results stay as they are."""
    rng = random.Random(5)
    speak = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    own, foreign = ["th", "ing", "and", "er"], ["ος", "και", "την", "ωφ"]
    docs = documents(spark, [*(speak(own) for _ in range(40)), speak(foreign), "thing", None, "12 %"]).withColumnRenamed("source", "oddity")
    kept = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.when(F.col("doc_id") < 40, "en")), "")
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["score"], r["oddity"]) for r in kept.collect()} == {(i, "old", f"s{i % 3}") for i in [*range(40), 41]}


def test_the_sample_holds_different_texts(spark):
    rows = [("one", "en")] * 50 + [("two", "en"), ("three", "en"), ("eins", "de"), (None, "de"), ("nix", None)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    every, fewer = (language_id.learn_languages(labelled, docs_per_language=n) for n in (3, 2))
    once = language_id.learn_languages(labelled.distinct(), docs_per_language=3)
    assert every.languages == ["de", "en"] and np.array_equal(every.chance, once.chance)
    assert not np.array_equal(every.chance, fewer.chance)


def test_long_pieces_take_part_in_the_sum():
    long = "▁responsabilidad"
    pieces = language_id.read_pieces(bpe.tokenizer_file("piece_bpe_32k.model"))
    assert max(map(len, pieces)) == 16
    letters = {c: i for i, c in enumerate(dict.fromkeys(long), 1)}
    chance = np.full((len(letters) + 2, 1), 0.01)
    chance[-1] = 0.5
    models = language_id.PieceModels(["x"], {**letters, long: len(letters) + 1}, chance)
    assert np.exp(models.log_words([long]))[0, 0] == pytest.approx(0.5)


def test_toxicity_finds_one_word_in_a_long_text(spark):
    rng = random.Random(2)
    text = lambda n, word="": " ".join([*(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}t" for _ in range(n)), word])
    texts = [text(rng.randrange(5, 40), "horrid " if i % 4 == 0 else "") + text(rng.randrange(5, 40)) for i in range(240)]
    model = toxicity.fit_toxicity(texts, [int(i % 4 == 0) for i in range(240)])
    rows = toxicity.score_toxicity(documents(spark, [text(400, "Horrid! ") + text(300), text(700), *ODD]), model).orderBy("doc_id").collect()
    assert [r["predicted"] for r in rows[:4]] == [1, 0, 0, 0]
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_every_passage_as_long_as_a_window_is_read_whole():
    offsets = np.array([0, 260, 260, 265])
    found = toxicity.Stretches.of(offsets)
    windows = [int(start) + k for start, held in zip(found.start, found.held) for k in range(held)]
    assert windows == [*range(260 - toxicity.WINDOW + 1), 260, 260]
    assert found.end.tolist() == [260] * 5 + [265] and found.first.tolist() == [0, 4, 5]
    assert toxicity.STARTS + toxicity.WINDOW - 1 == toxicity.STRETCH


def test_shared_states_give_each_window_its_own_score():
    """Attention over a window of a stretch equals pooling that window alone."""
    rng = np.random.default_rng(1)
    reader = toxicity.GatedReader.fresh()
    real = (np.arange(toxicity.STRETCH)[:, None] < np.array([96, 40, 3, 0])).astype(np.float32)
    x = rng.normal(size=(toxicity.STRETCH, toxicity.FEATURES, 4)).astype(np.float32) * real[:, None]
    scores = reader.windows(x, real)
    for start, stretch in ((0, 0), (72, 0), (30, 0), (16, 1), (0, 2), (0, 3)):
        place = np.arange(toxicity.STRETCH)[:, None] - start
        alone = reader.pool(x, real, real * ((place >= 0) & (place < toxicity.WINDOW)))[0][stretch]
        assert scores[start, stretch] == pytest.approx(alone, abs=1e-4)


def test_gradient_of_the_gated_network():
    rng = np.random.default_rng(0)
    reader = toxicity.GatedReader({k: v.astype(float) for k, v in toxicity.GatedReader.fresh().weights.items()})
    real = (np.arange(toxicity.WINDOW)[:, None] < np.array([24, 9, 3])).astype(float)
    inside = real * (np.arange(toxicity.WINDOW)[:, None] >= np.array([7, 2, 0]))
    x, toxic = rng.normal(size=(toxicity.WINDOW, toxicity.FEATURES, 3)) * real[:, None], np.array([1.0, 0, 1])

    def loss():
        logit = reader.pool(x, real, inside)[0]
        return float(np.mean(np.logaddexp(0, logit) - toxic * logit))

    for name, gradient in reader.gradient(x, real, inside, toxic).items():
        at, weights = np.unravel_index(np.abs(gradient).argmax(), gradient.shape), reader.weights[name]
        weights[at] += 1e-3
        high = loss()
        weights[at] -= 2e-3
        assert (high - loss()) / 2e-3 == pytest.approx(float(gradient[at]), rel=0.02)
        weights[at] += 1e-3


def test_pseudo_likelihood_prefers_known_order(spark):
    texts = ["the cat sat on the mat"] * 60 + ["mat the on sat cat the", *ODD]
    rows = pseudo_likelihood.score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0]["mean_log_likelihood"] > rows[60]["mean_log_likelihood"]
    assert rows[61]["n_words"] == 0 and rows[61]["log_likelihood"] == 0 and rows[61]["mean_log_likelihood"] is None


def test_pseudo_likelihood_tells_rare_words_of_like_spelling_apart(spark):
    rng = random.Random(3)
    common = [f"{a}{b}{c}" for a in "bcdfgklm" for b in "aeiou" for c in "nrstdlkp"]
    texts = [" ".join(rng.choices(common, k=80)) + " the grey harbour sleeps" for _ in range(60)]
    texts += ["the grey harbour sleeps", "the grey qxzvkwj sleeps", "the grey lantern sleeps"]
    rows = pseudo_likelihood.score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    known, nonsense, other = (r["log_likelihood"] for r in rows[60:])
    assert known > other + 1 and other > nonsense + 1


def subwords():
    with open(bpe.tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return pseudo_likelihood.Subwords(f.read())


def test_windows_hold_the_tokens_of_each_word_on_its_own():
    texts = ["it's  the\u00e9 \u00a0 a\u00a0 \u00a0b\t\u3000\u3000x caf\u00e9\u0085 \u4e2d\u6587 12ab\x1c \x1c '", None, " \n", "\u00a0", "caf\u00e9 it's"]
    cutter = subwords()
    words, ends, windows = cutter.windows(pa.array(texts))
    expected = [[cutter.encoding.encode_ordinary(" " + w) for w in re.findall(r"[^ \t-\r]+", t or "")] for t in texts]
    assert words.tolist() == [len(t) for t in expected]
    left, right, tokens = pseudo_likelihood.unpacked(windows, cutter.size)
    for k, text in enumerate(expected):
        ids, own = [i for word in text for i in word], slice(ends[k], ends[k + 1])
        assert tokens[own].tolist() == ids
        assert left[own].tolist() == [cutter.edge, *ids][: len(ids)] and right[own].tolist() == [*ids, cutter.edge][1:][: len(ids)]


def test_windows_keep_no_words_of_earlier_texts():
    cutter = subwords()
    cutter.windows(pa.array(["a b"]))
    tracemalloc.start()
    try:
        for k in range(3):
            cutter.windows(pa.array([" ".join(f"w{k}x{i}" for i in range(20_000))]))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 1_000_000


def test_chances_of_all_tokens_sum_to_one_and_start_at_their_share():
    counts = np.array([1, 50, 7, 7, 900, 3])
    network, tokens = pseudo_likelihood.WindowNetwork.fresh(counts), np.arange(6)
    assert np.exp(network.log_chances(tokens * 0, tokens * 0, tokens)) == pytest.approx(counts / counts.sum(), rel=1e-4)
    network.weights[2] = np.random.default_rng(0).normal(size=network.weights[2].shape)
    assert np.exp(network.log_chances(tokens * 0 + 2, tokens * 0 + 5, tokens)).sum() == pytest.approx(1, rel=1e-4)


def test_training_reaches_every_window_with_more_workers_for_more_windows(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "SHARE", 1000)
    size = 3001
    windows = spark.range(3000).selectExpr(f"(id * {size} + (id + 1) % 3000) * {size} + (id + 2) % 3000 as window", "if(id = 0, 5000000, 1) as n").repartition(6)
    network = pseudo_likelihood.train_network(windows, size)
    fresh = pseudo_likelihood.WindowNetwork.fresh(np.array([1] * 2 + [5000001] + [2] * 2997))
    assert (network.weights[:2, :3000] != fresh.weights[:2, :3000]).any(axis=2).all()


def test_mix_meets_weights_and_repeats(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(2000)] + [(9000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = {r["source"]: r["n"] for r in mixing.mix_sources(docs, evenness=1.0, repeats=3).groupBy("source").agg({"*": "count"}).toDF("source", "n").collect()}
    assert drawn["small"] == pytest.approx(600, abs=2) and drawn["big"] == pytest.approx(1400, abs=2)
    even = mixing.mix_sources(docs, budget=4000, evenness=1.0)
    assert {r[0]: r[1] for r in even.groupBy("source").count().collect() if r[0]} == {"small": pytest.approx(200, abs=1), "big": pytest.approx(200, abs=1)}


def test_mix_keeps_columns_of_any_name(spark):
    names = ["own", "end", "whole", "blocks", "own_block", "copies", "row", "room", "position"]
    docs = spark.createDataFrame([(i, "a b", "s", *range(9)) for i in range(20)], "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    drawn = mixing.mix_sources(docs)
    assert drawn.columns == [*docs.columns[:-1], "copy", "block", "position"]
    assert {tuple(r[n] for n in names[:-1]) for r in drawn.collect()} == {tuple(range(8))}


def test_blocks_follow_the_tokens(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 1)
    docs = spark.range(20_000).selectExpr("id as doc_id", "'w' as text", "'s' as source")
    drawn = mixing.mix_sources(docs, budget=15_000)
    assert drawn.count() == pytest.approx(15_000, abs=1)
    assert drawn.select("block").distinct().count() > 5000


def test_empty_tables(spark):
    none = documents(spark, ["a"]).limit(0)
    for run in (bpe.encode_documents, minmax_dedup.near_duplicates, mixing.mix_sources, token_counts.count_tokens, pseudo_likelihood.score_documents):
        assert run(none).count() == 0
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(none, none.selectExpr("doc_id", "1 toxic"))).count() == 0
