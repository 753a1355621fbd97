"""Executors need no installed copy of the package."""

import os
import subprocess
import sys

import chatpulse

SCRIPT = """
import sys
sys.path.insert(0, {root!r})  # of this process only; Python workers don't inherit it
from pyspark.sql import SparkSession
from chatpulse.llm.language_id import identify_languages
from chatpulse.llm.quality_classifier import score_quality
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
rows = [(i, "ab ac ad " * 9 if i % 2 else "XY! XZ! " * 9, "en" if i % 2 else "fr") for i in range(40)]
docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
assert all(r.lang_pred == rows[r.doc_id][2] for r in identify_languages(docs, docs).collect())
labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
assert all(r.predicted == r.doc_id % 2 for r in score_quality(docs, labels).collect())
print("both ran")
"""


def test_classifiers_run_where_executors_lack_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(chatpulse.__file__))
    kept = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and os.path.abspath(p) != root]
    settings = {**os.environ, "PYTHONPATH": os.pathsep.join(kept)}
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], cwd=tmp_path, env=settings, capture_output=True, text=True, timeout=300)
    assert "both ran" in done.stdout, done.stderr[-2000:]
