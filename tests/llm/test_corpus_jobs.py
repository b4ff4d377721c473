"""Every corpus job on whole tables against a plain Python version, and on odd and empty tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lossrank.llm import (exact_dedup, license_scan, loss_difference, mixing, near_dedup, packing, quality_net, quality_rules,
                          sharding, token_files)
from lossrank.llm.tokens import tokenizer_path

JOBS = [sharding.shard_documents, exact_dedup.exact_copies, near_dedup.near_duplicates, packing.packed_documents,
        mixing.source_mix, license_scan.licensed_documents, token_files.stored_tokens, quality_net.document_quality,
        quality_rules.rule_verdicts, loss_difference.target_likeness]


@pytest.fixture(scope="module")
def docs(sf0001):
    return pd.read_parquet(f"{sf0001}/documents.parquet").set_index("doc_id").text.fillna("")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_odd_and_empty_tables(spark, odd_folder, empty_folder, job):
    out = job(spark, odd_folder)
    if job is packing.packed_documents:
        out = out.where("start = 0")  # one row per piece of a document
    assert len(out.collect()) == 15
    assert job(spark, empty_folder).count() == 0


def test_shards(spark, sf0001, docs):
    out = sharding.shard_documents(spark, sf0001).toPandas()
    assert (out.text_crc32 == [zlib.crc32(docs[d].encode()) for d in out.doc_id]).all()
    for _, slots in out.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert (out.grown_shard[out.grown_shard != out.shard] == sharding.SHARDS).all()


def test_shards_follow_weights(spark):
    keys = spark.range(20_000)
    shard = sharding.rendezvous_shard([keys["id"]], [1.0, 2.0, 1.0]).alias("shard")
    counts = {r["shard"]: r["count"] for r in keys.select(shard).groupBy("shard").count().collect()}
    assert abs(counts[1] / 20_000 - 0.5) < 0.02


def test_exact_copies(spark, sf0001, docs):
    out = exact_dedup.exact_copies(spark, sf0001).toPandas().set_index("doc_id")
    groups = docs.reset_index().groupby("text").doc_id.agg(["max", "size"])
    assert len(out) == len(docs)
    for doc, text in docs.items():
        row = out.loc[doc]
        assert (row.keep_id, row.group_size, row.kept) == (*groups.loc[text], doc == groups.loc[text, "max"])
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_block_names_do_not_depend_on_addresses(spark):
    from pyspark.sql import functions as F

    texts = ["ab" * n for n in range(1, 30)] + ["ab" * 7, "ab" * 28 + "x", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weak = lambda block, seed: F.octet_length(block) if seed == 0 else exact_dedup.block_address(block, seed)
    names = exact_dedup.name_texts(rows, block_bytes=8, address=weak).toPandas()
    found = defaultdict(set)
    for r in names.itertuples():
        found[r.level, r.name].add(texts[r.doc_id])
    assert len(found) == len(set(texts)) and all(len(t) == 1 for t in found.values())


def _shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _components(sets):
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in sets}


def test_near_duplicates(spark, sf0001, docs):
    out = near_dedup.near_duplicates(spark, sf0001).toPandas().set_index("doc_id")
    sets = {k: _shingles(t) for k, t in docs.items()}
    assert out.component_id.to_dict() == _components(sets)
    assert out.n_shingles.to_dict() == {k: len(s) for k, s in sets.items()}


def test_candidates_stay_in_tables(spark, sf0001, monkeypatch):
    def collected(self):
        raise AssertionError("a table of documents was collected")

    rows = near_dedup.staged(near_dedup.with_row(spark.read.parquet(f"{sf0001}/documents.parquet")), "near-texts")
    monkeypatch.setattr(type(rows), "toPandas", collected)
    assert near_dedup.near_copies(rows).count() == rows.count()


def test_no_link_is_lost_between_blocks(spark):
    # Copies that are each near the first text, but mostly not near each other, cut into many blocks.
    base = [f"w{i}" for i in range(300)]
    texts = [base] + [[f"{w}x{k}" if i % 60 == k % 60 else w for i, w in enumerate(base)] for k in range(60)]
    texts += [[f"other{k}{w}" for w in base] for k in range(5)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "__row long, text string")
    out = near_dedup.near_copies(rows, percent=85, block_shingles=3000).toPandas().set_index("__row")
    assert out.component.to_dict() == _components({i: _shingles(" ".join(t)) for i, t in enumerate(texts)})


def test_training_data_keeps_one_of_texts_four_fifths_alike(spark):
    base = [f"w{i}" for i in range(105)]
    near = [f"{w}x" if i in (30, 70) else w for i, w in enumerate(base)]  # 91 of 111 shingles are common: 0.82
    far = [f"{w}y" if i in (20, 50, 80) else w for i, w in enumerate(base)]  # 86 of 116: 0.74
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((base, near, far))], "doc_id long, text string")
    docs = corpus_pipeline.keep_one_of_near_copies(spark, rows, "")
    assert sorted(r["doc_id"] for r in docs.collect()) == [0, 2]


def test_packed_pieces_cover_every_document(spark, sf0001, docs):
    out = packing.packed_documents(spark, sf0001).toPandas()
    encode = Tokenizer.from_file(tokenizer_path()).encode
    for doc, pieces in out.sort_values("start").groupby("doc_id"):
        ids = np.array([*encode(docs[doc], add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in pieces.itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    fill = out.sort_values("offset").groupby("sequence_id")
    assert all((g.offset == g.length.cumsum() - g.length).all() for _, g in fill)
    assert fill.length.sum().max() <= 4096 and fill.length.sum().mean() > 0.97 * 4096


def test_licence_phrases(spark, sf0001, docs):
    out = license_scan.licensed_documents(spark, sf0001).toPandas().set_index("doc_id")
    lower = str.maketrans(license_scan.UPPER, license_scan.LOWER)
    for doc, text in docs.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(lower))
        places = [i for phrase in ("mit license", "apache license", "general public license")
                  for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        row = out.loc[doc]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        if places:
            assert (row.first_word, row.last_word) == (min(places), max(places))


def test_licence_templates_match_in_place(spark):
    text = ("Copyright. Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that these terms hold.")
    rows = spark.createDataFrame([(text,), ("use source forms and binary",)], "text string")
    found = [[license_scan.TEMPLATES[m["template"]].label for m in r["matches"]]
             for r in license_scan.scan_licenses(rows).collect()]
    assert sorted(found) == [[], ["bsd"]]


def test_mix_meets_its_targets(spark, sf0001):
    out = mixing.source_mix(spark, sf0001).toPandas()
    sources = out.groupby(["source_size", "target"])["taken"].sum()
    largest = out["size"].max()
    assert all(abs(taken - target) <= largest / 2 for (_, target), taken in sources.items())
    assert (out.taken <= 3 * out["size"]).all() and abs(out.groupby("source_size").target.first().sum() - out["size"].sum()) < 1
    again = mixing.source_mix(spark, sf0001).toPandas()
    assert out.set_index("doc_id").taken.to_dict() == again.set_index("doc_id").taken.to_dict()


def test_no_document_that_fits_is_left_out_of_the_mix(spark, sf0001, monkeypatch):
    monkeypatch.setattr(mixing._fitting_documents, "__defaults__", (3,))  # several steps per source
    out = mixing.source_mix(spark, sf0001).toPandas()
    for (source_size, target), docs in out[out["size"] > 0].groupby(["source_size", "target"]):
        left_out = docs[docs.taken == docs["size"] * (target // source_size)]
        assert (left_out["size"] > target - docs.taken.sum()).all()


def test_capped_targets_are_shared_again(spark):
    rows = spark.createDataFrame([("a", 10, 3.0), ("b", 500, 1.0), ("c", 490, 1.0)], "source string, source_size long, weight double")
    target = {r["source"]: r["target"] for r in mixing.mix_targets(rows).collect()}
    assert target == {"a": 30.0, "b": 485.0, "c": 485.0}


def test_statistics_and_verdicts(spark, sf0001, docs):
    out = quality_rules.rule_verdicts(spark, sf0001).toPandas().set_index("doc_id")
    for doc, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(out.loc[doc])[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                           len(lines) - len(set(lines)), len(again))


def test_trees_are_monotonic():
    draw = np.random.default_rng(5)
    x = draw.uniform(size=(3000, 2))
    poor = (x[:, 0] + 0.3 * np.sin(20 * x[:, 0]) + draw.normal(0, 0.2, 3000) > 0.6).astype(float)
    trees = quality_rules.fit_trees(x, poor, np.array([True, False]))
    line = np.stack([np.linspace(0, 1, 500), np.full(500, 0.5)], 1)
    assert (np.diff(trees.score(line)) >= -1e-12).all() and trees.score(line)[-1] > trees.score(line)[0]


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 31])
def test_bit_packing_round_trip(bits):
    texts = [np.random.default_rng(n).integers(0, 1 << bits, n).astype("<u4") for n in (0, 1, 300, 77)]
    file = token_files.TokenFile(token_files.encode_file([5, None, 7, 7], [t.tobytes() for t in texts], 1 << bits, block_ids=64))
    assert file.keys == [5, None, 7, 7] and file.bits == bits
    assert all((file.document(i) == t).all() for i, t in enumerate(texts))
    assert all((a == b).all() for a, b in zip(file.documents(), texts))


def test_stored_tokens(spark, sf0001, docs):
    encode, start = Tokenizer.from_file(tokenizer_path()).encode, 0
    for r in token_files.stored_tokens(spark, sf0001).orderBy("doc_id").collect():
        ids = np.array([*encode(docs[r["doc_id"]], add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_network_on_held_out_documents(spark, sf001):
    out = quality_net.document_quality(spark, sf001).where("held_out").toPandas()
    known = out.merge(pd.read_parquet(f"{sf001}/labels.parquet"), on="doc_id")
    assert (known.predicted == known.quality).mean() > 0.9


@pytest.mark.parametrize("length", [0, 1, 250, 256, 257, 271, 272, 273, 500, 1024, 3000])
def test_long_texts_are_scored_whole(monkeypatch, length):
    net, draw = quality_net.QualityNet.fresh(1), np.random.default_rng(length)
    text = draw.choice(np.frombuffer(b"abcd !#", np.uint8), length)
    whole = net.combine(net.pool([text]))
    monkeypatch.setattr(quality_net, "SEGMENT", 256)
    assert np.allclose(net.score([text[:7], text, text[:0]])[1], whole[0], atol=1e-6)


def test_pipeline(spark, odd_folder, sf0001):
    for folder in (odd_folder, sf0001):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
            assert docs.columns == columns, name
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_losses_of_both_models(spark):
    texts = ["the cat sat on the cat", "", "a cat sat on é", "the cat sat on the cat", "on the mat the cat sat", "dog"]
    target = {0, 2, 4}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in target], "doc_id long")
    out = loss_difference.loss_differences(rows, good, chunk_bytes=20).toPandas().set_index("doc_id")
    padded = [[None, None, "<begin>", *t.split()] for t in texts]
    vocabulary = len({w for t in texts for w in t.split()})
    for column, members in (("target_loss", target), ("background_loss", range(len(texts)))):
        for i, text in enumerate(padded):
            # The models know all texts but the one that is scored.
            others = [padded[m] for m in members if m != i]
            grams = Counter(tuple(t[e - k:e]) for t in others for e in range(3, len(t) + 1) for k in (1, 2, 3))
            words, loss = sum(len(t) - 3 for t in others), 0.0
            for e in range(4, len(text) + 1):
                chance = 0.9 * grams[text[e - 1],] / words + 0.1 / (vocabulary + 1)
                for k in (2, 3):
                    seen = grams[tuple(text[e - k:e - 1])]
                    chance = 0.5 * grams[tuple(text[e - k:e])] / seen + 0.5 * chance if seen else chance
                loss -= np.log(chance)
            assert abs(out.loc[i, column] - loss / max(1, len(text) - 3)) < 1e-9
    assert out.n_tokens.to_dict() == {i: len(t.split()) for i, t in enumerate(texts)}


def test_word_order_counts_in_likeness(spark):
    # Both kinds of text have the same words, in another order.
    texts = ["red fox and old dog ran home"] * 4 + ["home ran dog old and fox red"] * 4
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = loss_difference.loss_differences(rows, spark.createDataFrame([(0,), (1,)], "doc_id long"))
    difference = {r["doc_id"]: r["difference"] for r in out.collect()}
    assert max(difference[i] for i in range(4)) < min(difference[i] for i in range(4, 8))


def test_tables_of_a_few_words(spark):
    # Texts are read in slices, and a slice may hold fewer words than a shingle.
    texts = ["", "one", "one two", "one two three", "one two three four", "one two three four five", "one two three four five six"]
    for text in texts:
        batch = pa.RecordBatch.from_pydict({"text": [text]})
        assert [len(s) for s in near_dedup.shingle_sets(batch, "text")] == [len(_shingles(text))]
    rows = spark.createDataFrame(list(enumerate(texts * 2)), "__row long, text string").repartition(len(texts) * 2)
    found = {r["__row"]: r["component"] for r in near_dedup.near_copies(near_dedup.staged(rows, "few-words")).collect()}
    assert found == {0: 0, 7: 7} | {i: i % 7 for i in range(14) if i % 7}


def test_stages_keep_columns_of_any_name(spark):
    rows = [(i, f"{i} {'quite calm words ' * 30}", "s", i, f"t{i}", 2.5) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, __row long, `a.b` string, block double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    stages = [exact_dedup.drop_exact_copies, near_dedup.drop_near_copies, mixing.mixed_documents,
              lambda d: quality_net.drop_poor_documents(d, d, labels)]
    for stage in stages:
        out = stage(docs)
        assert out.columns == docs.columns
        assert {tuple(r) for r in out.collect()} <= {tuple(r) for r in rows}
        none = stage(docs.limit(0))
        assert none.columns == docs.columns and none.isEmpty()


def test_long_labelled_texts_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(quality_net, "SAMPLE_BYTES", 300)
    rows = [(i, ("calm words and more " if i % 2 else "!!## $$ 77 ## ") * 40) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    net = quality_net.learn_quality(docs, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int"))
    scores = {r["doc_id"]: r["score"] for r in quality_net.score_quality(docs, net).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(80))


def test_shard_sizes_while_shards_are_added(spark, sf0001, docs, empty_folder):
    out = sharding.shard_sizes(spark, sf0001).toPandas()
    assert len(out) == 136 and set(zip(out.n_shards, out.shard)) == {(n, s) for n in range(1, 17) for s in range(n)}
    assert (out.groupby("n_shards")["rows"].sum() == len(docs)).all()
    assert (out.groupby("n_shards")["bytes"].sum() == sum(len(t.encode()) for t in docs)).all()
    assert all((sizes.sort_values("n_shards")["bytes"].diff().dropna() <= 0).all() for _, sizes in out.groupby("shard"))
    assert sharding.shard_sizes(spark, empty_folder).agg({"rows": "sum"}).first()[0] == 0
