"""The whole corpus pipeline on odd rows and on an empty table."""

from __future__ import annotations

import os
import random
import uuid

import corpus_pipeline
from tests.llm.rows import odd_documents, prose


def corpus_folder(spark, scratch, docs):
    """A data folder with these documents, made-up labels and one made-up benchmark question."""
    folder = os.path.join(scratch, f"corpus-{uuid.uuid4().hex[:8]}")
    question = prose(random.Random(31), 30, 99)
    tables = {"documents": docs,
              "labels": spark.createDataFrame([(3, 1, 0), (7, 1, 0), (None, 1, 1), (9, 0, None)],
                                              "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, question), (None, None), (2, "")], "item_id long, text string")}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder, question


def test_pipeline_on_odd_rows(spark, scratch):
    docs = odd_documents(spark)
    _, question = corpus_folder(spark, scratch, docs.limit(0))
    leaked = spark.createDataFrame([(50, f"Before it. {question} After it.")], "doc_id long, text string")
    clean = spark.createDataFrame([(51, prose(random.Random(32), 80))], "doc_id long, text string")
    folder, _ = corpus_folder(spark, scratch, docs.unionByName(leaked.union(clean), allowMissingColumns=True))
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in pieces}
    # The question's document goes and clean ones stay.
    assert 50 not in ids and {3, 7, 51} <= ids
    # Of the long text's copies the exact one goes, and the other keeps only its own last line.
    assert 4 in ids and 5 not in ids
    assert sum(r.length for r in pieces if r.doc_id == 6) < 100 < sum(r.length for r in pieces if r.doc_id == 4)


def test_pipeline_on_an_empty_table(spark, scratch):
    folder, _ = corpus_folder(spark, scratch, odd_documents(spark).limit(0))
    assert corpus_pipeline.run(spark, folder).count() == 0
