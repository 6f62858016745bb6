"""Corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import collections
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cdnpulse.llm import (classlm, language, mixing, packing, preferences, quality, sharding, spotsigs,
                          toxicity)
from cdnpulse.llm.lineage import checkpointed

SCHEMA = "doc_id long, text string, lang string, source string, row string, label string"


def _docs(spark, texts, **columns):
    """Documents with columns named like those the operators use inside."""
    langs = columns.get("langs", [None] * len(texts))
    return spark.createDataFrame([(k, t, l, f"host{k % 3}", "r", "l") for k, (t, l) in enumerate(zip(texts, langs))], SCHEMA)


def _odd(spark):
    rows = [(1, None, None, None, None, None), (2, "", "en", "a", "", ""), (None, "no id here", None, "a", "", ""),
            (3, "same row", "en", "a", "", ""), (3, "same row", "en", "a", "", ""), (4, " \n\t ", "en", None, "", ""),
            (5, "long " * 60_000, "en", "b", "", ""), (6, "x" * 300_000, "fr", "b", "", "")]
    return spark.createDataFrame(rows, SCHEMA)


def _leaves_no_shuffle_files(spark, keep):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before = shuffle_files()
    kept = keep(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    until = time.monotonic() + 10
    while (left := shuffle_files() - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left and kept.count() == 7


def test_a_kept_table_leaves_no_shuffle_files(spark):
    _leaves_no_shuffle_files(spark, checkpointed)


def test_tables_of_the_class_model_leave_no_shuffle_files(spark):
    _leaves_no_shuffle_files(spark, classlm._stored)


def test_shards_are_even_and_adding_one_moves_few(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")

    def shards(n, slack):
        return {r.row.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs, F.col("doc_id"), n, slack).collect()}

    even = shards(7, 0.0)
    sizes = collections.Counter(s for s, _ in even.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(slot for s, slot in even.values() if s == shard) == list(range(size))
    before, after = shards(9, 0.25), shards(10, 0.25)
    assert sum(before[k][0] != after[k][0] for k in before) < 0.3 * len(before)


def test_packed_ids_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["it's  we'll\n\n go", " lead", "end ", "¿qué? ¡sí!", "a　 b", "x " * 50, "", "tab\t x\n y",
             "one <|endoftext|> two", "<|endoftext|><|endoftext|>", "no <|endofte|endoftext|>"]
    added = packing.read_added_tokens(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(_docs(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), length=16, added=added).collect()
    found = collections.defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(found[piece.doc_id]) and piece.offset + piece.length <= 16
        found[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert dict(found) == {k: coder.encode(t, add_special_tokens=False).ids + [1] for k, t in enumerate(texts)}
    full = collections.Counter()
    for piece in pieces:
        full[piece.sequence_id] += piece.length
    assert all(n == 16 for s, n in full.items() if s < max(full))


def test_host_with_mostly_failures_loses_its_good_documents(spark):
    good = " ".join(f"word{k}" for k in range(60))
    rows = [(k, "short", None, "bad", "", "") for k in range(40)] + [(99, good, None, "bad", "", "")]
    rows += [(100 + k, good + str(k), None, f"fine{k % 4}", "", "") for k in range(80)]
    kept = {r.doc_id for r in quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).where("kept").select("row.doc_id").collect()}
    assert kept == {100 + k for k in range(80)}


def test_code_switched_text_is_labelled_in_parts():
    import pyarrow as pa

    model = language.fit_languages([("the cat and the dog are here", "en"), ("le chat et le chien sont la", "fr")] * 5)
    share = model.shares(pa.array(["the dog and the cat", "le chien et le chat", "the dog and the cat\nle chien et le chat"]))
    assert share[0, 0] > 0.9 and share[1, 1] > 0.9 and 0.3 < share[2, 0] < 0.7


def test_lexicon_sees_through_disguise_and_spares_exceptions():
    # Invented sentences for this test.
    labelled = [(f"you are a clown number {k} truly", 1) for k in range(30)]
    labelled += [(f"a calm day number {k} truly", 0) for k in range(300)] + [("the clown fish swims", 0)] * 3
    lexicon = toxicity.learn_lexicon(labelled)
    assert lexicon.score("you CL0WN") > 0.5 and lexicon.score("сlown") > 0.5  # the last with a Cyrillic letter
    assert lexicon.score("a clown fish") < 0.5 and lexicon.score(None) < 0.5


def test_an_exception_never_erases_an_entry():
    # Invented sentences for this test.
    labelled = [(f"truly a clown number {k}", 1) for k in range(30)]
    labelled += [(f"a calm day number {k}", 0) for k in range(300)] + [("he was no clown", 0)] * 3
    lexicon = toxicity.learn_lexicon(labelled)
    assert lexicon.score("such a clown") > 0.5 > lexicon.score("a calm day")


def test_rates_meet_targets(spark):
    rng = np.random.default_rng(3)
    p = rng.dirichlet([0.3, 0.3, 0.3], 500)
    rows = spark.createDataFrame([(x.tolist(), int(t)) for x, t in zip(p, rng.integers(1, 900, 500))], "posterior array<double>, tokens long")
    tokens = np.array([r.tokens for r in rows.collect()])
    for shares in ([0.6, 0.3, 0.1], [0.9, 0.05, 0.05]):
        targets = np.array(shares) * tokens.sum()
        rate = mixing.rates_after(p, mixing.fit_rates(rows, targets), None)
        assert (rate >= 0).all() and np.abs((p * (rate * tokens)[:, None]).sum(axis=0) - targets).max() < 0.05 * tokens.sum()


def test_mixing_stage_keeps_the_total_and_repeats_scarce_languages(spark):
    texts = [f"the cat and the dog {k}" for k in range(600)] + [f"le chat et le chien {k}" for k in range(12)]
    docs = _docs(spark, texts, langs=["en"] * 600 + ["fr"] * 12)
    mixed = corpus_pipeline.mix_to_shares(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert 0.9 * len(texts) < len(rows) < 1.1 * len(texts)
    assert sum(r.lang == "fr" for r in rows) > 20


def test_preference_pairs_share_their_prompt_once(spark):
    # Invented chat turns for this test.
    turns = [(1, side, 0, "user", "Hi") for side in ("chosen", "rejected")] + [
        (1, "chosen", 1, "assistant", "Hello!"), (1, "rejected", 1, "assistant", "Go away"), (1, "rejected", 2, "user", None)]
    [row] = preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")).collect()
    assert row.common_turns == 1 and row.prompt == "<|turn|>user\nHi<|end|>\n"
    assert [s.text for s in row.chosen if s.trained] == ["Hello!<|end|>\n"]
    assert [s.trained for s in row.rejected] == [False, True, False, False]


def test_similar_fingerprints_equal_brute_force(spark):
    random.seed(2)
    sets = [sorted(random.sample(range(40), random.randrange(8, 30))) for _ in range(40)]
    sets += [s[1:] for s in sets[:20]]
    rows = spark.createDataFrame(list(enumerate(sets)), "id long, signatures array<int>")
    got = {tuple(sorted((r.left_id, r.right_id))) for r in spotsigs.similar_pairs(rows).collect()}
    want = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if sets[a] != sets[b]
            and len(set(sets[a]) & set(sets[b])) >= 0.75 * len(set(sets[a]) | set(sets[b]))}
    assert got == want


def test_one_shared_sentence_is_no_whole_fingerprint(spark):
    texts = [" ".join(f"{w}{k}" for k in range(n)) + " under the licence terms" for w, n in (("red", 90), ("blue", 60), ("red", 89))]
    a, b, c = (set(r[0]) for r in _docs(spark, texts).orderBy("doc_id").select(spotsigs.signatures(F.col("text"))).collect())
    assert a & b and len(a & b) < 0.1 * len(a | b)
    assert len(a & c) > 0.9 * len(a | c)


def test_class_model_beats_word_counts_on_held_out_texts(spark):
    random.seed(1)
    nouns, verbs = [f"noun{k}s" for k in range(60)], [f"verb{k}ed" for k in range(60)]
    texts = [" ".join(random.choice(verbs if k % 2 else nouns) for k in range(40)) for _ in range(200)]
    scored = classlm.score_texts(_docs(spark, texts), F.col("doc_id") % 4 != 0).where("doc_id % 4 = 0")
    total = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_every_word_is_classed_by_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(classlm, "SHARED_WORDS", 300)  # so that most words meet their class in a join
    random.seed(4)
    nouns, verbs = [f"n{k}xx" for k in range(1500)], [f"v{k}xx" for k in range(1500)]  # all of one ending
    texts = _docs(spark, [" ".join(random.choice(verbs if k % 2 else nouns) for k in range(40)) for _ in range(1500)]).select("text")
    stored = classlm.store_words(texts)
    found = classlm.cluster_words(stored, classlm.count_words(stored)).toArrow()
    home = dict(zip(found["word"].to_pylist(), found["class"].to_pylist()))
    assert len(home) == 3000
    [(_, words, *_)] = classlm._words(texts.sparkSession.createDataFrame([(" ".join(nouns + verbs),)], "text string").toArrow()["text"].chunk(0))
    used = [collections.Counter(home[w] for w in part) for part in (words[:1500].tolist(), words[1500:].tolist())]
    mixed = sum(min(used[0][c], used[1][c]) for c in range(classlm.CLASSES))
    assert mixed < 30


def test_word_classes_do_not_depend_on_how_the_vocabulary_is_parted(spark, monkeypatch):
    monkeypatch.setattr(classlm, "SHARED_WORDS", 50)  # so that most words meet their class in a join
    random.seed(6)
    texts = _docs(spark, [" ".join(f"w{int(random.paretovariate(0.6)) % 900}" for _ in range(60)) for _ in range(300)]).select("text")
    stored = classlm.store_words(texts)
    vocabulary = classlm.count_words(stored)
    whole = sorted(map(tuple, classlm.cluster_words(stored, vocabulary).collect()))
    monkeypatch.setattr(classlm, "PART_TOKENS", 1000)
    monkeypatch.setattr(classlm, "MOVED_WORDS", 7)
    monkeypatch.setattr(classlm, "HELD_NEIGHBOURS", 2000)
    assert sorted(map(tuple, classlm.cluster_words(stored, vocabulary).collect())) == whole
