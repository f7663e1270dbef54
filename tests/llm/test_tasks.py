"""Tests that Python UDFs receive size-limited batches and do not require the library on the executors."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import col

from flagfall.llm import articles, bpe, embeddings, quality, simhash, tasks
from flagfall.llm.gzip_members import member_reader, write_members
from tests.compare import column_values


def test_udf_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id), 40000) AS text"
    )
    sizes = tasks.with_batch_udf_column(
        texts, "size", "long", lambda: get_batch_sizes, col("text")
    ).select("size")
    assert max(column_values(sizes, "size")) < tasks.BATCH_BYTES + 121_000


def test_task_code_unpickles_without_library_installed():
    task_code = (
        articles.main_text,
        bpe.PrefixEncoder,
        embeddings.cells_of,
        quality.QualityModel,
        simhash.fingerprint,
    )
    script = "import pickle, sys; sys.modules['flagfall'] = None; pickle.load(sys.stdin.buffer)"
    pickled_code = cloudpickle.dumps([*task_code, member_reader, write_members])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_code, check=True, timeout=120
    )
