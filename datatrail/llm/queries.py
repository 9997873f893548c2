"""The corpus jobs: each applies one operator to a whole table of a folder.

Every job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datatrail.llm import (
    exact_dedup,
    html_text,
    language,
    line_dedup,
    lm_score,
    mixing,
    near_dedup,
    packing,
    phrases,
    quality,
    secrets,
    url_filter,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays of all equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text properties and the keep decision of every document."""
    docs = _table(spark, base_dir, "documents")
    model = quality.train_quality_model(docs, _table(spark, base_dir, "labels"))
    return (quality.judge_quality(docs.select("doc_id", "text"), model)
            .select("row.doc_id", *(f"verdict.{c}" for c in [*quality.COUNTS, "base_failed", "kept", "quality"])))


def held_out_documents(remainders: int) -> Column:
    """Whether a document is kept from training: one in ``remainders``, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(remainders)) == 1


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from two thirds of them."""
    docs = _table(spark, base_dir, "documents")
    model = language.train_language_model(docs.where(~held_out_documents(3)))
    return (language.identify_language(docs, model)
            .select("doc_id", F.coalesce(held_out_documents(3), F.lit(False)).alias("held_out"), "lang_pred", "score"))


#: Relative token weights of the training mix. Sources weigh by the square root of their
#: tokens, so that a large one does not crowd out the others.
MIX_WEIGHTS = {"domain": {"prose": 0.9, "table": 0.1}, "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15},
               "source": 0.5}


def mix_levels() -> dict[str, Column]:
    """The tree that documents are mixed by: domain, language, source."""
    table = F.coalesce(F.col("text").contains(" | "), F.lit(False))
    return {"domain": F.when(table, "table").otherwise("prose"), "lang": F.col("lang"), "source": F.col("source")}


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    docs = _table(spark, base_dir, "documents")
    mixed = mixing.mix_documents(docs, mix_levels(), MIX_WEIGHTS, mixing.word_count(F.col("text")))
    return mixed.select("row.doc_id", "domain", "lang", "source", "tokens", "copies")


#: (verdict, host, path) rules that come before the list of unwanted sites.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to crawl each page, by its url."""
    pages = _table(spark, base_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.unwanted_hosts(pages))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document, with those that few sources hold told apart."""
    return secrets.secret_report(secrets.find_secrets(_table(spark, base_dir, "documents")))


def document_lm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document, by a model of four fifths of them."""
    return lm_score.score_texts(_table(spark, base_dir, "documents"), held_out_documents(5))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = _table(spark, base_dir, "pages")
    texts = html_text.extract_text(pages, html_text.train_page_model(pages))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_kept_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_common_lines(docs, line_dedup.update_index(docs))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def corpus_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, base_dir, "documents"))
