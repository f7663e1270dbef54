"""Training corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
return complete rows of ``docs`` and preserve its columns, regardless of their names. Null text is treated as empty,
long text is not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from flagfall.llm import exact_copies, quality, queries, simhash
from flagfall.llm.tables import store
from flagfall.sources.filesystem import staging_folder
from flagfall.sources.tables import Tables
from flagfall.workspace import get_shared_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled data in ``sf_dir``. Duplicates get the same result."""
    tables = Tables(spark, sf_dir)
    model = queries.train_quality_classifier(
        tables.read("documents"), tables.read("labels")
    )
    return quality.filter_by_quality(docs, model, queries.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id (nulls last)."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each cluster (nulls last)."""
    return simhash.drop_near_duplicates(docs, **queries.SIMHASH_OPTIONS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Documents with no words are dropped."""
    return queries.build_training_mixture(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the token count and digests for each input row, including repeated rows."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each writes to the shared folder, but only the final output is retained."""
    docs = Tables(spark, sf_dir).read("documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with staging_folder(spark, get_shared_folder(spark)) as staging_dir:
        for stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir), staging_dir)
        return store(final_stage(spark, docs, sf_dir))
