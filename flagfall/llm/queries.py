"""Queries that run the corpus operators with production settings on the standard tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    regexp_extract,
    sha2,
    size,
)

from flagfall.llm import (
    articles,
    bpe,
    embeddings,
    exact_copies,
    licences,
    mixing,
    quality,
    simhash,
    urls,
)
from flagfall.llm.warc import WebArchive
from flagfall.operators.frames import create_literal_df
from flagfall.sources.tables import Tables, resolve_output_folder

MIN_COSINE = 0.95
MIN_QUALITY = 0.3
SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 3}
HOLDOUT_FOLDS = 5
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_PASSES = 2


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its connected component and whether it is kept."""
    return embeddings.find_near_duplicate_vectors(
        Tables(spark, data_dir).read("embeddings"), MIN_COSINE
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize_documents(
        Tables(spark, data_dir).read("documents"), tokenizer_dir
    ).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Pages join to labels on the document id at the end of the URL path, and count as bad if low quality or toxic.
    """
    tables = Tables(spark, data_dir)
    pages = tables.read("pages").select("page_id", "url")
    url_doc_id = regexp_extract(
        urls.extract_path(col("url")), r"/(\d+)(?:\.\w+)?/?$", 1
    ).try_cast("long")
    labelled = pages.join(tables.read("labels"), url_doc_id == col("doc_id"))
    reputation = urls.fit_reputation(
        labelled.selectExpr("url", "greatest(quality = 0, toxic = 1) AS bad")
    )
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return urls.classify_urls(pages, rules, reputation).drop("url")


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families mentioned in each document, with the matching paragraphs."""
    docs = Tables(spark, data_dir).read("documents")
    return licences.scan_licences(docs, licences.fit_licence_model(docs)).select(
        "doc_id", "licences", "findings"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and holdout flag."""
    tables = Tables(spark, data_dir)
    docs = tables.read("documents")
    return quality.score_quality(
        docs, train_quality_classifier(docs, tables.read("labels"))
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in characters."""
    extracted = articles.extract_articles(Tables(spark, data_dir).read("pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component, linking fingerprints within Hamming distance 3."""
    return simhash.find_near_duplicate_texts(
        Tables(spark, data_dir).read("documents"), **SIMHASH_OPTIONS
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, look up each URL in the index and return metadata for the records read back."""
    pages = Tables(spark, data_dir).read("pages")
    archive = WebArchive(
        spark, resolve_output_folder(spark, data_dir, output, "archive")
    )
    archive.write(pages)
    return archive.read(archive.find(pages)).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group."""
    return exact_copies.mark_copies(Tables(spark, data_dir).read("documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mixture samples per document, with its source's size and target."""
    return build_training_mixture(Tables(spark, data_dir).read("documents")).usage()


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train the quality classifier, excluding the 20% of labels in the holdout set."""
    return quality.fit_quality_model(docs, labels.filter(~_is_holdout()))


def build_training_mixture(docs: DataFrame) -> mixing.SourceMixture:
    return mixing.SourceMixture(
        docs,
        mixing.round_robin_weights(SOURCE_WEIGHTS),
        volume=MIX_VOLUME,
        max_passes=MAX_PASSES,
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token ids, token count and digests. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    ranks = bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return bpe.encode_and_decode(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % HOLDOUT_FOLDS == 0
