"""Test the shuffle volume per input row of the more expensive jobs."""

from functools import partial
from random import Random
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from reelsync.functions.ids import pack_id, unpack_id
from reelsync.model import CATALOGUE_CHANGES, MOVIES, TableSchema
from reelsync.operators import graphs, neighbours
from reelsync.plans import learning, network, text
from reelsync.sources.table import Table
from tests.support import assert_same_rows, uuid_of, write_dataset

pytestmark = pytest.mark.usefixtures("only_tiny_broadcasts")

FILMS, CAST, WORDS = 3000, 8, 30


@pytest.fixture
def only_tiny_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a synthetic catalogue whose change log reassigns 1% of credits to the first film."""
    rng = Random(1)

    def make_row(**values):
        return {"id": uuid_of(rng.getrandbits(128)), **values}

    def generate_description():
        return " ".join(f"w{word}" for word in rng.sample(range(200), WORDS))

    films = [
        make_row(
            title="Film",
            type="movie",
            rating=rng.randint(1, 10),
            description=generate_description(),
        )
        for _ in range(FILMS)
    ]
    persons = [make_row(full_name=f"First{n} Last{n}") for n in range(FILMS)]
    genres = [make_row(name=f"Genre {n}") for n in range(30)]
    credits = [
        make_row(film_work_id=film["id"], person_id=person["id"], role="actor")
        for film in films
        for person in rng.sample(persons, CAST)
    ]
    credit_update = {
        "table_name": "person_film_work",
        "op": "update",
        "film_work_id": films[0]["id"],
    }
    return write_dataset(
        tmp_path_factory.mktemp("catalogue"),
        film_work=films,
        person=persons,
        genre=genres,
        person_film_work=credits,
        genre_film_work=[
            make_row(film_work_id=film["id"], genre_id=rng.choice(genres)["id"])
            for film in films
        ],
        catalogue_changes=[
            credit | credit_update | {"change_id": n, "row_id": credit["id"]}
            for n, credit in enumerate(credits[::100])
        ],
    )


def _collect_stage_metrics(spark, job):
    """Run ``job``, collect its result and return the metrics for each stage."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def _measure_shuffle_bytes(spark, job, *args):
    return sum(
        stage.shuffleWriteBytes()
        for stage in _collect_stage_metrics(spark, partial(job, *args))
    )


def test_packed_ids_are_compact_and_lossless(spark):
    canonical = uuid_of(0xABCDEF << 100)
    non_canonical = [
        canonical.upper(),
        canonical.replace("-", ""),
        f"{canonical}\n",
        "",
        "ид",
        "x" * 16,
    ]
    ids_df = spark.createDataFrame(
        [(value,) for value in (canonical, *non_canonical, None)], "id string"
    )
    rows = ids_df.select("id", pack_id("id"), unpack_id(pack_id("id"))).collect()
    assert all(original == restored for original, _, restored in rows)
    assert len(rows[0][1]) == 16 and len({repr(row[1]) for row in rows}) == len(rows)


def test_rating_prediction_shuffles_one_compact_row_per_credit(spark, data_dir):
    shuffle_bytes = _measure_shuffle_bytes(
        spark, learning.predict_film_ratings, spark, data_dir
    )
    assert shuffle_bytes / (FILMS * CAST) < 300


def test_genre_prediction_does_not_shuffle_film_genre_pairs(spark, data_dir):
    shuffle_bytes = _measure_shuffle_bytes(
        spark, learning.predict_film_genres, spark, data_dir
    )
    assert shuffle_bytes / (FILMS * WORDS) < 48


def test_similarity_search_avoids_shuffling_film_ids(spark, data_dir):
    shuffle_bytes = _measure_shuffle_bytes(
        spark, network.similar_films, spark, data_dir
    )
    assert shuffle_bytes / (FILMS * CAST) < 650


def test_topic_modelling_shuffles_documents_rather_than_words(spark, data_dir):
    stages = _collect_stage_metrics(
        spark, partial(learning.description_topics, spark, data_dir, n_topics=2)
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) / (FILMS * WORDS) < 1


def test_random_walk_combines_messages_regardless_of_shuffle_partitions(
    spark, settings
):
    parallelism = spark.sparkContext.defaultParallelism
    nodes_per_side = 20 * parallelism
    settings({"spark.sql.shuffle.partitions": str(nodes_per_side)})
    edges_df = spark.range(nodes_per_side**2).selectExpr(
        f"id % {nodes_per_side} AS member", f"id DIV {nodes_per_side} AS team"
    )
    stages = _collect_stage_metrics(spark, partial(graphs.walk_scores, edges_df))
    # The edges are shuffled twice. The initial scores are already correct, so one iteration runs.
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages) / nodes_per_side**2 < 2.7
    )


def test_read_in_place_avoids_shuffling_full_rows(spark, out_dir):
    schema = TableSchema(
        name="wide", columns={"id": "string", "body": "string"}, key=("id",)
    )
    table = Table(spark, out_dir, schema)
    numbers_df = spark.range(30_000).toDF("n")
    df = numbers_df.selectExpr(
        "n", "md5(string(n)) AS id", "sha2(string(n), 512) AS body"
    )
    table.replace(df.filter("n < 20000"))
    table.append(df.filter("n BETWEEN 20000 AND 29000"))
    table.upsert(df.filter("n % 2 = 1").withColumn("body", F.lit("edited")))
    table.delete(df.filter("n % 7 = 0"))
    assert_same_rows(table.read_in_place(), table.read())
    assert (
        _measure_shuffle_bytes(spark, table.read_in_place)
        / _measure_shuffle_bytes(spark, table.read)
        < 0.6
    )


def test_text_index_shuffles_each_word_once(spark, data_dir):
    shuffle_bytes = _measure_shuffle_bytes(spark, text.text_term_table, spark, data_dir)
    assert shuffle_bytes / (FILMS * (WORDS + 2 * CAST)) < 65


def test_nearest_neighbours_task_size_stays_bounded_as_input_grows(spark):
    def measure_max_rows_per_task(count):
        vectors_df = spark.range(count).selectExpr(
            "string(id) AS id",
            "array(0, 1) AS slots",
            "array(sin(id), cos(id)) AS weights",
        )
        stages = _collect_stage_metrics(
            spark, partial(neighbours.nearest_neighbours, vectors_df, 2, 1, 20)
        )
        return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)

    count_to_saturate_cores = round(120 * spark.sparkContext.defaultParallelism**0.5)
    baseline_rows, scaled_rows = (
        measure_max_rows_per_task(factor * count_to_saturate_cores) for factor in (1, 2)
    )
    assert scaled_rows / baseline_rows < 1.5
