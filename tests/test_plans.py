"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from reelsync.jobs import JOBS
from reelsync.model import CATALOGUE_CHANGES, TABLES
from reelsync.operators.groups import skew_join
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: get_executed_plan(JOBS[name](spark, small_dir))


def test_watermark_filters_are_pushed_down_and_columns_are_pruned(plan_of, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of("affected_films")
    assert plan.count("GreaterThan(modified,") == 3
    assert "description" not in plan and "full_name" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "shape_film_documents",
        "conform_to_schema",
        "load_report",
        "search_phrase",
        "change_fanout",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    plan_of, as_on_a_cluster, name
):
    plan = plan_of(name)
    assert not [node for node in ("Python", "Cartesian", "Broadcast") if node in plan]


def test_analyzer_avoids_shuffle_by_token(plan_of):
    assert "hashpartitioning" not in plan_of("analyze_ru_en")


@pytest.mark.parametrize("name", ["top_films_per_genre", "complete_titles"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, as_on_a_cluster, name):
    limits = [line for line in plan_of(name).splitlines() if "WindowGroupLimit" in line]
    assert [line.split()[-1] for line in limits] == ["Final", "Partial"]


def test_global_sort_avoids_single_partition(plan_of):
    assert "SinglePartition" not in plan_of("sort_by_raw_title")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations(
    spark, as_on_a_cluster, settings, how
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    key_counts = skewed_df.groupBy("key").count()

    def get_aggregation_plan(joined):
        return get_executed_plan(
            joined.groupBy("key").agg(F.sum(F.hash(*joined.columns)))
        )

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(key_counts, "key", how)
    )
    assert "skew=true" in get_aggregation_plan(
        skew_join(skewed_df, key_counts, "key", how)
    )
