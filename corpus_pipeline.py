"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

    spark-submit corpus_pipeline.py --data /data/in --out /data/tokens

The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage reads
the output of the previous one. Null or empty texts pass the filters, except that all texts without
words are near-duplicates of each other. Duplicate rows are kept or dropped together, and empty
input produces empty output. Columns other than ``text`` and ``n_chars`` pass through unchanged,
regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.decontamination import drop_contaminated
from reelsync.llm.line_runs import remove_repeated_runs
from reelsync.llm.queries import encode_and_decode, read_table, train_toxicity_model
from reelsync.llm.simhash import drop_near_duplicates
from reelsync.llm.toxicity import drop_toxic
from reelsync.session import build_session
from reelsync.sources.inputs import repartition_if_small
from reelsync.sources.scratch import new_scratch_path, temporary_scratch


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        repartition_if_small(docs), train_toxicity_model(spark, docs, data_dir)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left blank as a result."""
    deduped_df = remove_repeated_runs(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    n_chars = F.expr("if(n_removed_lines = 0, row.n_chars, length(text))")
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    return deduped_df.filter(r"n_removed_lines = 0 OR text RLIKE '\\S'").select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either before or after line deduplication."""
    originals = read_table(spark, data_dir, "documents")
    return drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark"), originals=originals
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return (
        encode_and_decode(docs)
        .withColumns({"n_tokens": F.size("ids").cast("bigint"), "lossless": lossless})
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materialising each result in shared scratch storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with temporary_scratch(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--out", required=True, help="new folder for the encoded documents"
    )
    arguments = parser.parse_args()
    spark = build_session("corpus_pipeline")
    with temporary_scratch(spark):
        run(spark, arguments.data).write.parquet(arguments.out)


if __name__ == "__main__":
    main()
