"""Corpus jobs: each applies one operator to a whole stored table.

Every job takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from txnflow.llm.benchmarks import with_benchmark_hits
from txnflow.llm.lines import cleaned_texts
from txnflow.llm.packing import packed_documents
from txnflow.llm.quality import learn_quality, quality_verdicts
from txnflow.llm.repeats import without_repeats
from txnflow.llm.secrets import learn_from_documents, secret_spans
from txnflow.llm.simhash import near_duplicates
from txnflow.llm.tables import read_table
from txnflow.llm.token_files import token_file_index
from txnflow.llm.tokens import tokenizer_path
from txnflow.llm.toxicity import learn_toxicity, toxicity_scores
from txnflow.llm.vector_search import best_matches
from txnflow.llm.warc import archived_pages
from txnflow.llm.whitening import whitened_components


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts that decide it."""
    docs = read_table(spark, sf_dir, "documents")
    return quality_verdicts(docs, learn_quality(docs, read_table(spark, sf_dir, "labels")))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored pages written as compressed web archives, as read back from them."""
    return archived_pages(read_table(spark, sf_dir, "pages"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packed_documents(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: how many of each known form, and where all of them are."""
    docs = read_table(spark, sf_dir, "documents")
    found = secret_spans(docs, learn_from_documents(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s.kind != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes or more, and a digest of the rest."""
    return without_repeats(read_table(spark, sf_dir, "documents"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels; the others stay held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    terms, weights = learn_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return toxicity_scores(docs, terms, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def boilerplate_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's text without the lines that many sites share."""
    return cleaned_texts(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = with_benchmark_hits(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                read_table(spark, sf_dir, "benchmark"))
    items = F.col("hits.items")
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "hits.contaminated")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the corpus written as seekable token files, as read back from them."""
    return token_file_index(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def white_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's coordinates along the 32 leading components, uncorrelated and of variance one."""
    return whitened_components(read_table(spark, sf_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, exactly."""
    return best_matches(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
