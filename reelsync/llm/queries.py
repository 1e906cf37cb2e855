"""Jobs that each apply one operator to a table in a data directory and return per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.decontamination import find_benchmark_matches
from reelsync.llm.identifiers import IDENTIFIER_TYPES
from reelsync.llm.line_runs import remove_repeated_runs
from reelsync.llm.piece_model import load_piece_model
from reelsync.llm.pieces import with_round_trip
from reelsync.llm.sanitisation import sanitise
from reelsync.llm.simhash import group_near_duplicates
from reelsync.llm.substrings import remove_repeated_substrings
from reelsync.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, with_toxicity
from reelsync.llm.vector_search import quantise, top_inner_products
from reelsync.llm.warc import build_page_index, read_archives, write_archives
from reelsync.sources.inputs import repartition_if_small
from reelsync.sources.scratch import resolve_output_folder
from reelsync.sources.storage import next_numbered_folder

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled rows of ``docs``, excluding the held-out set."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add the token ``ids`` (ending with EOS) and their ``decoded`` text to ``docs``."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = load_piece_model(os.path.join(model_dir, PIECE_MODEL))
    return with_round_trip(repartition_if_small(docs), model)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items and list the match locations."""
    docs = _read_texts(spark, data_dir)
    matches = find_benchmark_matches(
        repartition_if_small(docs), read_table(spark, data_dir, "benchmark")
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.max("similarity").alias("similarity"),
        F.sort_array(F.collect_set(F.struct(*matches.drop("doc_id").columns))).alias(
            "matches"
        ),
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "matches IS NOT NULL AS contaminated",
            "coalesce(similarity, 0D) AS similarity",
            "coalesce(matches, array()) AS matches",
        )
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    return encode_and_decode(_read_texts(spark, data_dir), tokenizer_dir).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Run an exact top-k inner product search for each ``vec_id`` divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), scale).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels and score every document."""
    docs = _read_texts(spark, data_dir)
    return with_toxicity(
        repartition_if_small(docs), train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back and index them."""
    path = next_numbered_folder(
        spark, f"{resolve_output_folder(spark, out_dir)}/archives"
    )
    write_archives(read_table(spark, data_dir, "pages"), path)
    return build_page_index(read_archives(spark, path, strict=True))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise every document, and list the spans of its identifiers and of revealing terms."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    return sanitise(repartition_if_small(_read_texts(spark, data_dir))).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, x -> x.kind = '{kind}'))) AS n_{kind}"
            for kind in IDENTIFIER_TYPES
        ),
        f"sha2({format_spans_sql(f'filter(spans, x -> x.kind IN {IDENTIFIER_TYPES})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "sha2(sanitised, 256) AS sanitised_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate earlier runs from every document."""
    return remove_repeated_runs(_read_texts(spark, data_dir))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and report removals per document."""
    return remove_repeated_substrings(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its duplicate group."""
    groups = group_near_duplicates(repartition_if_small(_read_texts(spark, data_dir)))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
