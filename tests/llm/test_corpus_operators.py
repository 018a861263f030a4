"""The corpus operators against brute-force versions, on rows made up for the tests.

The rows hold nulls, empty and long texts, repeated rows and ids, and a
column whose name an operator uses itself.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from dualmode.llm import bpe, langid, lengths, lines, mixing, perplexity, simhash, suffixes, toxicity, vectors
from dualmode.llm.components import connected_components
from dualmode.llm.queries import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, fp string"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)

    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8)))

    texts = [" ".join(word() for _ in range(rng.choice([3, 40, 90]))) for _ in range(60)]
    passage = " ".join(word() for _ in range(40))
    texts += [t + " " + passage + " " + word() for t in texts[:12]] + [t + " end" for t in texts[20:30]] + texts[5:9]
    texts += [None, "", " \n\t", "é" * 300, "ab" * 400, "one", "one two", (passage + "\n") * 900]
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "ü"][i % 4], "x") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (7, "another text under an id that exists", "en", "a", "x"), (None, texts[0], "en", "a", None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def roots(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    return [find(i) for i in range(n)]


def by_id(rows):
    return sorted(map(tuple, rows), key=str)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (7, 7), (None, 3)], "src long, dst long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(201)} | {(400, 400), (500, 400)}


def test_simhash_groups(spark, documents):
    rows = documents.select("doc_id", "text").collect()
    fps = [simhash.fingerprint(r.text) for r in rows]
    group = roots(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (fps[i] ^ fps[j]).bit_count() <= 3])
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    got = simhash.near_duplicate_groups(documents).select("doc_id", "fp", "component_id").collect()
    assert by_id((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == by_id((r.doc_id, f, least[g]) for r, f, g in zip(rows, fps, group))
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group))
    assert simhash.keep_one_per_group(documents.limit(0)).count() == 0


def test_repeated_text_is_cut(documents):
    seen, want = {}, []
    for r in sorted(documents.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0)):
        data, here, gone = (r.text or "").encode(), set(), set()
        order = (r.doc_id is None, r.doc_id or 0)
        for p in range(len(data) - 99):
            w = data[p : p + 100]
            if w in here or seen.get(w, order) < order:
                gone.update(range(p, p + 100))
            here.add(w)
            seen.setdefault(w, order)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        want.append((r.doc_id, len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    assert by_id(suffixes.removal_report(documents).collect()) == by_id(want)
    cut = suffixes.remove_repeats(documents)
    assert cut.columns == documents.columns and cut.count() == documents.count()


def test_repeated_text_shuffles_its_anchors_once(documents):
    plan = suffixes.removal_report(documents)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(anchor") == 1


def test_mix_meets_its_targets(documents):
    sized = documents.withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.draw_mix(sized, "size", identity=("doc_id", "text"), shards=5).select("row.source", "row.size", "source_size", "target", "copies").collect()
    assert len(rows) == documents.count()
    assert {c.shard for r in rows for c in r.copies} <= set(range(5))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert sum(c.words for r in own for c in r.copies) == round(own[0].target) <= 2 * own[0].source_size
    mixed = mixing.mix_documents(documents, shards=5)
    assert mixed.columns == documents.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(c.words for r in rows for c in r.copies)
    assert mixing.mix_documents(documents.limit(0)).count() == 0


def test_targets_stop_at_two_epochs():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    quotas = np.array([7, 0, 30])
    dealt = mixing.split_quotas(quotas, 6, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == quotas.tolist() and np.ptp(dealt.sum(axis=1)) <= 2


def test_tokens_equal_tiktoken_and_decode(spark, documents):
    ranks = bpe.load_ranks(vocabulary_path())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng, encoder = random.Random(2), bpe.Encoder(ranks)
    parts = ["a", "é", "the", "ing", "0", "漢", "x" * 9, " ", "  ", "\n", "\x1c", "\x85", "'s", "!!", "\x00", "😀", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 1, 5, 60]))) for _ in range(500)] + ["a" * 3000]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == known.encode_ordinary(text) and encoder.decode(ids.tolist()) == text.encode()
        assert encoder.listed(ids) == ",".join(map(str, known.encode_ordinary(text)))
    rows = documents.select("text", F.col("text").alias("same")).transform(bpe.with_token_ids, vocabulary_path(), "same").collect()
    assert len(rows) == documents.count()
    assert all(r.token_ids == known.encode_ordinary(r.text or "") for r in rows)


def test_context_totals(spark):
    sizes = [0, 5, 5, 9, 5000, 5000, 9000, None]
    rows = lengths.context_totals(lengths.length_histogram(spark.createDataFrame([(s,) for s in sizes], "n long"), "n")).collect()
    sizes = sizes[:-1]
    assert {r.context_limit for r in rows} == set(sizes)
    for r in rows:
        assert r.truncated_tokens == sum(min(s, r.context_limit) for s in sizes) and r.total_tokens == sum(sizes)
        assert r.docs_longer == sum(s > r.context_limit for s in sizes)
        assert r.share_fitting == pytest.approx(sum(s <= r.context_limit for s in sizes) / len(sizes))


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    v = np.concatenate([base[i % 60][None] + rng.normal(size=(1, 16)) * 0.25 for i in range(900)] + [base[:1]] * 5)
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0])]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = sum(got[i].n_links for i in range(len(v)))
    assert len(got) == len(rows) and 0.98 * (near.sum() - len(v)) <= found <= near.sum() - len(v)
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i in range(2000, 2005))


def test_links_that_a_graph_loses_beside_a_large_group_are_found(monkeypatch):
    rng = np.random.default_rng(3)
    pairs, group = rng.normal(size=(1000, 32)), rng.normal(size=32) + rng.normal(size=(500, 32)) * 0.1
    nodes = np.concatenate([pairs, pairs + rng.normal(size=pairs.shape) * 0.1, group])
    nodes /= np.linalg.norm(nodes, axis=1, keepdims=True)

    class Forgetful:
        """Finds matches in the large group only."""

        def __init__(self, vectors):
            self.vectors = vectors

        def search(self, queries, width):
            near = np.where(np.arange(len(nodes)) < 2000, -9, queries @ nodes.T)
            ids = np.argsort(-near, axis=1)[:, :width]
            return ids, np.take_along_axis(near, ids, 1)

    monkeypatch.setattr(vectors, "SmallWorld", Forgetful)
    found = np.zeros(len(nodes), int)
    for query, _ in vectors.audited_matches(nodes, nodes, np.arange(len(nodes)), 0.9):
        found += np.bincount(query, minlength=len(nodes))
    assert found.tolist() == (nodes @ nodes.T >= 0.9).sum(axis=1).tolist()


def test_held_out_languages(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = langid.train_language_model(documents.where("doc_id % 3 > 0"))
    rows = langid.with_language(documents.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.language.lang == r.lang for r in rows]) > 0.95
    assert langid.identify_language([None, "", "123 !"], model)[0] == ["und"] * 3
    assert langid.identify_language(["text"], langid.train_language_model(documents.limit(0)))[0] == ["und"]


def test_text_counts():
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices(["a", "b ", "c ", "\n", " ", "a b c ", "é#", "\x85", "|\t"], k=rng.choice([0, 2, 30])))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        split = text.split("\n")
        again = sum(1 for i, x in enumerate(split) if re.search(r"[^\x20\x09-\x0D]", x) and x in split[:i])
        assert lines.text_counts(text) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))


def test_quality_model_tells_symbols_from_prose(spark):
    prose, junk = "This is a line of plain words that ends well.\n" * 2, "buy### now%%% cheap$$$ stuff***\nMORE!! AND!! MORE!!"
    sample = spark.createDataFrame([(prose + str(i), True) for i in range(30)] + [(junk + str(i), False) for i in range(30)], "text string, good boolean")
    field = lines.train_field(sample)
    assert lines.content_share(prose, *field) == 1 and lines.content_share(junk, *field) == 0 and lines.content_share("", *field) == 0


def test_the_end_of_a_long_text_teaches(spark):
    prose, junk = "This is a line of plain words that ends well.\n", "buy### now%%% cheap$$$ stuff***\n"
    sample = spark.createDataFrame([(prose * 80, True)] * 20 + [(prose * 40 + junk * 40, False)] * 20, "text string, good boolean")
    field = lines.train_field(sample)
    assert lines.content_share(prose, *field) == 1 and lines.content_share(junk, *field) == 0


def test_disguised_words_are_restored_and_scored(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    counts = toxicity.train_character_model(documents)
    restorer = toxicity.Restorer(counts)
    # Made-up spellings of insults.
    assert [restorer.word(w) for w in ("m0r0n", "tr4sh", "stuuupid", "scum!!", "2024", "the")] == ["moron", "trash", "stupid", "scum", "2024", "the"]
    assert "idiot" in restorer.features("what an i d i o t")
    assert {"a", "moron"} <= restorer.features("you are a m o r o n")
    assert {"die", "scum"} <= restorer.features("d i e s c u m") and "die" in restorer.features("d.i.e")
    sample = documents.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("doc_id % 5 > 0").select("text", "toxic")
    rows = spark.createDataFrame([("you tr4sh",), ("a kind word",), (None,)], "text string")
    scores = [r.score for r in toxicity.with_toxicity(rows, counts, toxicity.train_markers(sample, counts)).collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_perplexity_of_trusted_and_random_text(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang = 'en'")
    model = perplexity.train_model(documents.where("doc_id % 2 = 0"))
    own = [r.text for r in documents.where("doc_id % 2 = 1").limit(50).collect()]
    shuffled = ["".join(random.Random(1).sample(t, len(t))) for t in own]
    rows = [(k, t) for k, texts in enumerate((own, shuffled, ["", None])) for t in texts]
    scores = perplexity.with_perplexity(spark.createDataFrame(rows, "kind int, text string"), model).collect()
    of = [[r.perplexity for r in scores if r.kind == k] for k in range(3)]
    assert len(scores) == len(rows) and np.median(of[0]) < 0.5 * np.median(of[1]) and of[2] == [None, None]


def test_every_ngram_of_a_large_alphabet_stays_apart(spark):
    # Made-up text over 20,000 characters: of so many n-grams, thousands would share a slot in a table of a million.
    rng = np.random.default_rng(1)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x4E00 + 20000, 2000))) for _ in range(100)]
    model = perplexity.train_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    grams = {f" {t} "[i : i + 4] for t in texts for i in range(len(t) - 1)}
    assert model.where("length(gram) = 4 AND log_p IS NOT NULL").count() >= len(grams) > 190_000
