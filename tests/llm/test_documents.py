"""Operators over documents, against plain versions on small rows."""

import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import (jaccard_join, language_id, packing, quality_classifier, quality_rules, source_mixing,
                      token_counts)
from kiln.llm.id_filter import may_be_in
from kiln.llm.tokenizers import WordEncoder, load_tokenizer, tokenizer_path

COLUMNS = "doc_id bigint, text string, lang string, source string, size string, score string"
WORDS = [f"w{i}" for i in range(300)]
LONG = " ".join(WORDS)
# Made-up texts: null, empty, white space only, no letters, repeated rows and ids, other scripts, very long.
TEXTS = [(1, None), (2, ""), (3, " \n\t "), (4, "12 !! 34"), (5, LONG), (5, LONG), (6, LONG.replace("w7 ", "x7 ")),
         (7, LONG.upper()), (8, "It's <|endoftext|> ÄÖ 日本語 </s> 　 x  y"), (9, "a b"), (10, "A  b\n"),
         (9, "another text under an id that repeats"), (None, LONG + " end"), (11, "the cat sat on the mat\n" * 6),
         (12, " ".join(WORDS[:12])), (13, " ".join(WORDS[:13])), (14, "word " * 30000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", None if n % 5 == 0 else f"s{n % 3}", "x", "y") for n, (i, text) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_packing_round_trip(docs, empty):
    tokenizer = load_tokenizer("word_bpe_49k.json")
    pieces = packing.pack(docs, longest=64).collect()
    found = defaultdict(list)
    for row in pieces:
        found[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        assert row.length == len(row.ids) // 4 <= 64 and row.length & (row.length - 1) == 0 and row.offset == 0
    want = defaultdict(list)
    for doc_id, text in TEXTS:
        want[doc_id] += tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for doc_id, ids in want.items():
        assert Counter(i for _, piece in found[doc_id] for i in piece) == Counter(ids)
    assert [i for _, piece in sorted(found[8]) for i in piece] == want[8]
    assert len({row.sequence_id for row in pieces}) == len(pieces)
    assert packing.pack(empty).count() == 0


def test_word_encoder_near_special_strings():
    tokenizer = load_tokenizer("word_bpe_49k.json")
    texts = ["<| İ!", "<|endoftext|>İ!", "a <|ENDOFTEXT|> B", "İ!", "ΟΔΟΣ <|", "x"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(tokenizer).encode(texts)]
    assert got == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_letters_of_all_planes_are_letters():
    codes, bounds = language_id.trigrams(["\U00030000\U00031000", "12"])
    last = codes & ((1 << language_id.BITS) - 1)
    assert (last[bounds[0]:bounds[1]] != language_id.GAP).any() and (last[bounds[1]:bounds[2]] == language_id.GAP).all()


def test_ids_in_the_filter_pass_it(spark):
    ids = spark.range(0, 40000, 7).select(F.col("id").alias("doc_id"))
    rows = spark.range(40000).select(F.col("id").alias("doc_id"))
    passed = {r.doc_id for r in rows.where(may_be_in(ids, "doc_id")).collect()}
    assert set(range(0, 40000, 7)) <= passed and len(passed) < 6000


def test_token_counts_equal_the_library(docs, empty):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect())
    assert got == Counter((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in TEXTS)
    assert token_counts.count_tokens(empty).count() == 0


def test_overlapping_and_nested_merges():
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    random = np.random.default_rng(4)
    texts = ["".join(random.choice(list("ab =-\n"), 60)) for _ in range(300)] + ["a" * 3000, "=" * 999]
    assert token_counts.pair_merger("piece_bpe_32k.model").count_texts(texts) == list(map(len, model.encode(texts)))


def test_long_words_and_runs_of_spaces():
    import sentencepiece
    model, random = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model")), np.random.default_rng(7)
    letters = ["".join(random.choice(list(signs), 100_000)) for signs in ("abcdefghijklmnopqrstuvwxyz", "etaoinsr", "aB3+/")]
    spaces = ["".join(random.choice(["  ", "         ", "a", "th", "\t", "\n"], 90)) for _ in range(200)]
    texts = [*letters, " " * 50_000 + "x", "x" + " " * 50_000, *spaces]
    started = time.monotonic()
    got = token_counts.PairMerger(tokenizer_path("piece_bpe_32k.model")).count_texts(texts)
    assert time.monotonic() - started < 60  # one round for each merge would take minutes
    assert got == list(map(len, model.encode(texts)))


def brute_components(texts, words, percent):
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return group, list(map(len, sets))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, empty, words, percent):
    random = np.random.default_rng(words)
    texts = [None, "", "a b", "A  b", LONG]
    for size in (8, 9, 11, 14, 20, 40, 120):
        base = [f"v{i}" for i in random.integers(0, 10**6, size)]
        for edits in range(6):
            copy = list(base)
            for at in random.integers(0, size, edits):
                copy[at] = f"e{random.integers(10**6)}"
            texts.append(" ".join(copy[: size - edits // 3]))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    group, sizes = brute_components(texts, words, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(rows, words, percent).collect()}
    assert got == {i: (sizes[i], group[i]) for i in range(len(texts))}


def test_long_lists_lose_no_link(spark, monkeypatch):
    # Near copies of one text in lists of many blocks, some in chains that no single member links.
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    random, texts = np.random.default_rng(9), []
    for start in range(3):
        base = [f"g{start}w{i}" for i in range(60)]
        for n in range(90):
            copy = list(base)
            copy[random.integers(60) if n % 3 else 5 + n // 2] = f"e{n}"
            texts.append(" ".join(copy[: 60 - n % 4]))
    group, sizes = brute_components(texts, 5, 80)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(rows).collect()}
    assert got == {i: (sizes[i], group[i]) for i in range(len(texts))}


def test_one_of_each_group(docs, empty):
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[5] == 1 and not ids[6] and not ids[7] and not ids[None] and ids[9] == 2 and not ids[10]
    assert all(ids[i] == 1 for i in (1, 2, 3, 4, 8, 11, 14))
    assert jaccard_join.one_of_each_group(empty).count() == 0


def test_quality_counts_match_plain_ones(spark, docs, empty):
    trusted = spark.createDataFrame([(5,), (5,), (None,)], "doc_id bigint")
    ratios = quality_rules.log_ratios(docs, trusted)
    got = docs.select("doc_id", quality_rules.verdict(docs.text, ratios).alias("v")).select("doc_id", "v.*").collect()

    def plain(text):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(covered), failed)

    assert Counter(tuple(r)[:7] for r in got) == Counter((i, *plain(text)) for i, text in TEXTS)
    assert quality_rules.keep_good(docs, trusted).columns == docs.columns
    assert quality_rules.keep_good(empty, trusted).count() == 0


def test_quality_rules_separate_trusted_from_junk(spark):
    random = np.random.default_rng(1)
    good = [(i, " ".join(random.choice(WORDS, 80))) for i in range(60)]
    junk = [(100 + i, " ".join(w + "***" for w in random.choice(WORDS, 80))) for i in range(20)]
    docs = spark.createDataFrame(good + junk, "doc_id bigint, text string")
    trusted = spark.createDataFrame([(i,) for i in range(30)], "doc_id bigint")
    assert {r.doc_id for r in quality_rules.keep_good(docs, trusted).collect()} == set(range(60))


def test_languages(spark, data_dir, docs, empty):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = language_id.in_fold(3, 1)
    models = language_id.train(table.where(~held_out))
    judged = language_id.identify(table.where(held_out), models).join(table, "doc_id")
    assert judged.where("lang_pred = lang").count() > 0.98 * judged.count()
    names, score, rejected = models.judge(["", "12 !!", "qzx jkvq xxzq wqkj " * 20])
    assert names[:2] == ["und", "und"] and score[0] == 0 and rejected.all()
    assert language_id.keep_known(docs, models).columns == docs.columns
    assert language_id.identify(docs, models).count() == len(TEXTS)
    nothing = language_id.train(empty)
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_rare_languages_keep_their_trigrams(spark):
    # A made-up language of over a million trigrams, each more frequent than those of the other one.
    signs = "".join(map(chr, np.random.default_rng(3).integers(0x4E00, 0x9FA5, 1_100_000)))
    rows = [(signs, "common"), (signs, "common"), ("the cat sat on the mat", "rare")]
    models = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    names, _, rejected = models.judge(["the cat sat on the mat"])
    assert names == ["rare"] and not rejected.any()


def test_quality_classifier_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = quality_classifier.document_quality(spark, folder).where("held_out")
    rows = got.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_classifier_without_labels(spark, docs):
    measured = quality_classifier.document_statistics(docs)
    labelled = spark.createDataFrame([], "x array<double>, y double")
    scores = quality_classifier.score_documents(measured, quality_classifier.fit(labelled)).collect()
    assert len(scores) == len(TEXTS) and {r.score for r in scores} == {0.5}


def test_isotonic_pools_falling_means():
    assert quality_classifier.isotonic(np.array([0, 1, 0, 2]), np.array([1, 1, 1, 2])).tolist() == [0, 0.5, 0.5, 1]


def highest_quotients(votes, seats):
    won = [0] * len(votes)
    for _ in range(seats):
        won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
    return won


def test_apportionment_matches_one_seat_at_a_time(spark):
    random = np.random.default_rng(2)
    rows, want = [], {}
    for group in range(12):
        votes, seats = random.integers(0, 1000, 7).astype(float).tolist(), int(random.integers(0, 60))
        rows += [(group, i, v, seats) for i, v in enumerate(votes)]
        want |= {(group, i): n for i, n in enumerate(highest_quotients(votes, seats))}
    parties = spark.createDataFrame(rows, "g int, party int, votes double, seats bigint")
    got = source_mixing.apportion(parties, "party", "votes", "seats", ["g"]).collect()
    assert {(r.g, r.party): r.quota for r in got} == want


def test_mix_comes_near_its_targets(spark, docs, empty):
    rows = [(i, None if i % 7 == 0 else f"s{i % 7}", 5 + i % 90) for i in range(3000) if i % 7 < 3 or i % 11 == 0]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = source_mixing.mix_sources(sized)
    got = mixed.collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixed.collect()))
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    assert all(abs(taken[s] - target[s]) <= 64 and target[s] <= 2 * size[s] for s in target)
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.mixed_documents(empty).count() == 0


def test_every_shard_keeps_its_quota(spark):
    random = np.random.default_rng(4)
    rows = [(i, "s", i % 5, int(random.integers(1, 60)), 6400) for i in range(1500)]
    placed = (spark.createDataFrame(rows, "doc_id int, source_key string, _shard int, size int, _more bigint")
              .withColumn("_order", F.xxhash64("doc_id")))
    quotas = source_mixing.shard_quotas(placed, block=32)
    found = {r._shard: r for r in quotas.collect()}
    assert [found[shard].quota for shard in range(5)] == highest_quotients([float(found[s].words) for s in range(5)], 200)
    chosen = source_mixing.chosen_in_shards(placed, quotas, block=32)
    taken = (placed.join(chosen, ["source_key", "_shard"])
             .where("_order <= _upto or array_contains(_fillers, _order)").groupBy("_shard").agg(F.sum("size").alias("n")).collect())
    assert len(taken) == 5 and all(abs(r.n - 32 * found[r._shard].quota) <= 2 for r in taken)


def test_many_shards_and_repeated_rows_reach_the_target(spark):
    rows = [(i // 3, "ab"[i % 7 == 0], 3 + i // 3 % 50) for i in range(6000)]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = source_mixing.mix_sources(sized, shard_words=64).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in got) == 6000 and all(abs(r.taken - r.target) <= 0.01 * r.target for r in got)


def test_mixed_texts_hold_the_words_taken(docs):
    sizes = docs.select("doc_id", "source", source_mixing.word_count(docs.text).alias("size"))
    taken = sum(r.taken for r in source_mixing.mix_sources(sizes).collect())
    texts = [r.text for r in source_mixing.mixed_documents(docs).collect()]
    assert sum(len(re.findall("[^\x20\x09-\x0D]+", text)) for text in texts) == taken


def test_mixed_texts_are_whole(spark):
    random = np.random.default_rng(6)
    sizes = [*random.integers(5, 400, 600).tolist(), 20000]
    rows = [(i, " ".join(f"w{k}" for k in range(size)), "abc"[i % 3]) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    copies = Counter((r.doc_id, r.text, r.source) for r in source_mixing.mixed_documents(docs).collect())
    assert set(copies) <= set(rows) and max(copies.values()) <= 2
    sized = docs.select("doc_id", "source", source_mixing.word_count(docs.text).alias("size"))
    targets = {r.source: r.target for r in source_mixing.mix_sources(sized).collect()}
    for source, target in targets.items():
        assert abs(sum(n * sizes[i] for (i, _, s), n in copies.items() if s == source) - target) <= 64


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_share_a_list(percent):
    rng = np.random.default_rng(percent)
    filing = jaccard_join.SizeAwareFiling(percent)
    for _ in range(2000):
        one = np.unique(rng.integers(0, 1 << 63, int(rng.integers(1, 300))).astype(np.uint64))
        lost, new = rng.integers(0, len(one) // 8 + 2, 2)
        other = np.union1d(rng.permutation(one)[lost:], rng.integers(0, 1 << 63, new).astype(np.uint64))
        shared = len(np.intersect1d(one, other))
        if shared and 100 * shared >= percent * (len(one) + len(other) - shared):
            assert len(np.intersect1d(filing.keys(one), filing.keys(other)))
