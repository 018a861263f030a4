"""The corpus queries and the stages of the pipeline on small tables written for the tests.

The texts are made up. The tables hold nulls, empty texts, repeated rows and
columns named like those that the operators add.
"""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
import tiktoken
from dualmode.llm import bpe, queries

CLASHING = "language string, score double, quality string, token_ids string, row string, spans string"
SCHEMAS = {
    "documents": f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int, score double",
    "pages": "page_id long, url string, html string, text string",
}
COLUMNS = {
    "simhash_near_duplicates": ["doc_id", "fingerprint", "component_id"],
    "near_embeddings": ["vec_id", "n_links", "component_id", "kept"],
    "repeated_text_removal": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "toxicity_scores": ["doc_id", "held_out", "score", "predicted"],
    "fluency_by_language": ["doc_id", "lang", "perplexity", "threshold", "kept"],
    "content_quality": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "bpe_round_trip": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "source_mix": ["doc_id", "size", "source_size", "target", "taken"],
    "token_totals_by_context_limit": None,
    "document_languages": ["doc_id", "held_out", "lang_pred", "score"],
    "dataset_manifest": ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
    "embedding_codes": ["vec_id", "code", "error", "label_error", "codebooks_sha256"],
    "page_articles": ["page_id", "url", "text", "n_chars"],
}
WORDS = {"en": "the house stands on a hill and its old door is open".split(), "de": "das Haus steht auf einem Hügel und seine Tür ist offen".split()}


def write(spark, folder, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    extra = ("x", 0.5, "x", "x", "x", "x")
    documents, labels = [], []
    for i in range(120):
        lang = "en" if i % 2 else "de"
        words = [rng.choice(WORDS[lang]) for _ in range(rng.choice([20, 60, 90]))]
        toxic = i % 6 == 0
        if toxic:
            words[3:3] = ["you", "st*pid", "1diot"]
        text = " ".join(words)
        documents.append((i, text, lang, ["a", "b", None][i % 3], len(text), *extra))
        labels.append((i, int(not toxic), int(toxic)))
    odd = [None, "", " \n", "½ ²", documents[4][1], documents[4][1], "漢字 😀"]
    documents += [(200 + i, text, None, "a", None, None, None, None, None, None, None) for i, text in enumerate(odd)]
    labels += [(200, None, None), (999, 1, 1)]
    base = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(40)]
    vectors = [(i, v, i % 3, None) for i, v in enumerate(base)] + [(50, [x * 2 for x in base[7]], None, None)]
    vectors += [(60, None, 1, None), (61, [0.0] * 16, 1, None), (62, [float("nan")] * 16, None, None)]
    html = "<html><body><nav>Home News</nav><article><p>{}</p></article><footer>All rights</footer></body></html>"
    pages = [(i, f"http://h.example/{i}", html.format(documents[i][1]), None) for i in range(12)] + [(20, None, None, None), (21, "http://h.example/x", "", None)]
    return {"documents": documents, "labels": labels, "embeddings": vectors, "pages": pages}


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("corpus")), rows)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("empty")), {name: [] for name in SCHEMAS})


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_every_row_gets_a_result(spark, rows, tables, name):
    got = getattr(queries, name)(spark, tables)
    if COLUMNS[name] is None:
        assert got.count()
        return
    assert got.columns[: len(COLUMNS[name])] == COLUMNS[name]
    table = {"vec_id": "embeddings", "page_id": "pages", "doc_id": "documents"}[COLUMNS[name][0]]
    left_out = {60, 62} if name == "embedding_codes" else set()
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in rows[table] if r[0] not in left_out)


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_empty_tables_give_no_rows(spark, empty, name):
    got = getattr(queries, name)(spark, empty).collect()
    assert not got or COLUMNS[name] is None


def test_held_out_rows_follow_the_checksum_of_their_id(spark, rows, tables):
    for name, parts, held in (("toxicity_scores", 5, 0), ("document_languages", 3, 1)):
        got = {r.doc_id: r for r in getattr(queries, name)(spark, tables).collect()}
        assert {i: r.held_out for i, r in got.items()} == {r[0]: zlib.crc32(str(r[0]).encode()) % parts == held for r in rows["documents"]}
        assert all(0 <= r.score <= 1 for r in got.values())
    assert {got[i].lang_pred for i in (200, 201, 202, 203)} == {"und"}
    right = [got[r[0]].lang_pred == r[2] for r in rows["documents"] if r[2] and got[r[0]].held_out]
    assert sum(right) >= 0.9 * len(right)


def test_digests_of_tokens_and_of_decoded_texts(spark, rows, tables):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.load_ranks(queries.vocabulary_path()), special_tokens={})
    want = set()
    for doc_id, text, *_ in rows["documents"]:
        ids = known.encode_ordinary(text or "")
        want.add((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert set(map(tuple, queries.bpe_round_trip(spark, tables).collect())) == want
