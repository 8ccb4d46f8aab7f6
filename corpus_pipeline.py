"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize a corpus.

    python corpus_pipeline.py FOLDER

runs all stages over ``FOLDER/documents.parquet``, with ``labels`` and ``benchmark`` beside it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontaminate import drop_contaminated
from starmart.llm.mixing import mix_sources
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.token_files import tokenized
from starmart.llm.toxicity import drop_toxic
from starmart.session import local_session, materialize
from starmart.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are toxic by the examples in ``labels``."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group within three bits of SimHash, on shingles of three words."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat ten words in a row of a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 3, 1, 2 in turn, none taken more than twice."""
    return mix_sources(docs, (3, 1, 2), share=1.5)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    return tokenized(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(local_session(), sys.argv[1]).show()
