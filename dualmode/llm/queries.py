"""Queries of the corpus operators over the tables of a folder.

Each function takes the session and the folder that holds the Parquet
tables, applies one operator to a whole table and returns its rows.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualmode.llm import bpe, codes, langid, lengths, lines, merkle, mixing, perplexity, simhash, suffixes, toxicity, vectors, webpages
from dualmode.llm.stored import stored
from dualmode.llm.text import held_out, id_fold
from dualmode.operators.parse import computed_once
from dualmode.sources.tables import read_table
from dualmode.work import checkpoint_root


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked by SimHashes at most 3 bits apart."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: a third of the documents is held out of training."""
    documents = read_table(spark, tables_dir, "documents")
    model = langid.train_language_model(documents.where(id_fold("doc_id", 3) != 1))
    return langid.with_language(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out("doc_id", 3, 1).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: strings of 100 bytes that occur earlier are cut."""
    return suffixes.removal_report(read_table(spark, tables_dir, "documents"), length=100)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: words that the mix takes of every document."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key")
    )
    drawn = mixing.draw_mix(documents, "size", identity=("doc_id", "text_key"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return drawn.select("row.doc_id", "row.size", "source_size", "target", taken.alias("taken"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every text encoded, and its ids decoded again."""
    digest = bpe.round_trip_digest(spark, vocabulary_path(tokenizer_dir))
    parts = F.split("digest", ",")
    return read_table(spark, tables_dir, "documents").select("doc_id", digest(F.col("text")).alias("digest")).select(
        "doc_id", parts[0].cast("long").alias("n_tokens"), parts[1].alias("ids_sha256"), parts[2].alias("decoded_sha256")
    )


def token_totals_by_context_limit(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents that fit and tokens that remain for every context limit; see ``lengths.context_totals``."""
    checkpoint_root(spark)
    count = bpe.token_count(spark, vocabulary_path(tokenizer_dir))
    counted = computed_once(read_table(spark, tables_dir, "documents").select("text"), "n_tokens", count(F.col("text")))
    return lengths.context_totals(lengths.length_histogram(counted, "n_tokens").checkpoint())


def toxicity_scores(spark: SparkSession, tables_dir: str, sample_rows: int = 6000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per document; a fifth of the ids is held out of training.

    The character model counts all documents. Markers of toxicity come from
    at most ``sample_rows`` labelled documents of each class.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where((id_fold("doc_id", 5) != 0) & F.col("toxic").isNotNull())
    counts = toxicity.train_character_model(documents)
    labelled = labels.select("doc_id", "toxic").withColumn("order", F.xxhash64("doc_id"))
    chosen = labelled.where("toxic = 1").orderBy("order", "doc_id").limit(sample_rows).unionByName(
        labelled.where("toxic = 0").orderBy("order", "doc_id").limit(sample_rows)
    )
    markers = toxicity.train_markers(documents.join(chosen, "doc_id").select("text", "toxic"), counts)
    return toxicity.with_toxicity(documents, counts, markers).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def fluency_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept``: trusted are documents labelled as of good quality.

    The model learns from three quarters of the trusted texts. The others, which
    it has not seen, set the thresholds, so that new texts are judged alike. Equal
    texts fall on the same side.
    """
    checkpoint_root(spark)
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("trusted", F.lit(True))
    unseen = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text", unseen.alias("unseen"))
    model = perplexity.train_model(documents.where("NOT unseen").join(good, "doc_id", "left_semi"))
    scored = perplexity.with_perplexity(documents, model).join(good, "doc_id", "left").checkpoint()
    judged = perplexity.keep_fluent(scored.withColumn("judge", F.coalesce(F.col("trusted") & F.col("unseen"), F.lit(False))), "judge")
    return judged.drop("trusted", "unseen", "judge")


def content_quality(spark: SparkSession, tables_dir: str, sample_rows: int = 2000) -> DataFrame:
    """``doc_id``, word and line counts, ``base_failed`` and ``kept`` for every document.

    The random field learns from at most ``sample_rows`` labelled documents of each quality.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labelled = read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), F.xxhash64("doc_id").alias("order"))
    chosen = labelled.where("good").orderBy("order", "doc_id").limit(sample_rows).unionByName(
        labelled.where("NOT good").orderBy("order", "doc_id").limit(sample_rows)
    )
    field = lines.train_field(documents.join(chosen, "doc_id").select("text", "good"))
    return lines.with_quality(documents, field).select("doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content"
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: vectors linked by a cosine of at least 0.9."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), least=0.9)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every web page."""
    pages = webpages.with_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's digest, its tree's and the manifest's root, its proof, and whether its text still verifies.

    To show that changes are found, a fifth of the documents is verified with
    its capital letters A to Z made small.
    """
    text, changed = F.col("text"), F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    claimed = F.when(id_fold("doc_id", 5) == 0, merkle.digest_of(*fields, changed))
    leaves = read_table(spark, tables_dir, "documents").select(
        F.col("source").alias("tree"), F.struct("doc_id", claimed.alias("claimed")).alias("item"), merkle.digest_of(*fields, text).alias("digest")
    )
    manifest = merkle.build_manifest(leaves)
    root = F.lit(manifest.root)
    return merkle.manifest_proofs(manifest).select(
        "item.doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        merkle.folded(F.coalesce("item.claimed", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256``: eight bytes for each vector, and what they lose by label."""
    coded, books = codes.with_codes(read_table(spark, tables_dir, "embeddings"), "embedding", "vec_id")
    coded = coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(books and books.digest()).alias("codebooks_sha256")
    )
