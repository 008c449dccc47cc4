"""Judging deliveries in separate sessions, and corpora without labels."""

import os
import subprocess
import sys

from fleetlens.llm import exact_dedup, toxicity
from tests.conftest import rows_of

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
EARLIER = """
import sys
from pyspark.sql import SparkSession
from fleetlens.llm.exact_dedup import DigestIndex, keep_new
path, shared = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "2")
         .config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", shared)
         .config("spark.checkpoint.dir", shared).getOrCreate())
rows = spark.createDataFrame([(1, "first text"), (2, "second text")], "doc_id long, text string")
assert keep_new(rows, DigestIndex(spark, "digests_of_a_corpus", path), "monday").count() == 2
"""


def test_index_outlives_its_session(spark, tmp_path):
    path = str(tmp_path / "index")
    subprocess.run([sys.executable, "-c", EARLIER, path, str(tmp_path / "shared")], check=True, cwd=ROOT,
                   env=os.environ | {"PYTHONPATH": ROOT})
    rows = spark.createDataFrame([(3, "first  text"), (4, "third text")], "doc_id long, text string")
    index = exact_dedup.DigestIndex(spark, "digests_of_a_corpus", path)
    assert [r["doc_id"] for r in rows_of(exact_dedup.keep_new(rows, index, "tuesday"))] == [4]
    got = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in rows_of(exact_dedup.judge(rows, index, "tuesday"))}
    assert got == {3: (1, False), 4: (4, True)}
    assert sorted(r["delivery"] for r in rows_of(index.read())) == ["monday", "monday", "tuesday"]


def test_nothing_is_toxic_without_labels(spark):
    rows = spark.createDataFrame([(i, t, "own", "own", 1) for i, t in enumerate(["some text", "", None])],
                                 "doc_id long, text string, id string, order string, toxic int")
    for labels in (spark.createDataFrame([], "doc_id long, toxic int"),
                   spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")):
        assert {(r["score"], r["predicted"]) for r in rows_of(toxicity.classify(rows, labels))} == {(0.0, 0)}
        assert toxicity.drop_toxic(rows, labels).count() == 3
    labels = spark.createDataFrame([(i, i % 2, "own") for i in range(3)], "doc_id long, toxic int, id string")
    assert toxicity.classify(rows, labels).count() == 3
