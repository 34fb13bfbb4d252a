"""Check that physical query plans scale to large tables."""

import os
import re

import pytest

from tablewright.plans import (
    classification,
    cleaning,
    combining,
    counting,
    evaluation,
    features,
    sampling,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job):
        job(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        cleaning.extract_number,
        features.quantile_bin,
        sampling.stratified_split,
        classification.qda_classify,
        classification.decision_tree_classify,
        classification.svm_fit_predict,
    ],
)
def test_fitted_rules_are_applied_in_the_jvm_without_a_shuffle(plan_of, job):
    plan = plan_of(job)
    assert count_shuffles(plan) == 0 and not re.search(
        "Python|Arrow|NestedLoop|Cartesian|Window", plan
    )


def test_regex_counts_uses_single_pruned_scan_and_partial_aggregation(plan_of):
    plan = plan_of(counting.regex_counts)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<seller_id:bigint,blurb:string>"
    ]
    assert (
        "PushedFilters: [IsNotNull(seller_id)]" in plan
        and "partial_count" in plan
        and count_shuffles(plan) == 1
    )


@pytest.mark.parametrize("job", [cleaning.drop_duplicates, evaluation.threshold_sweep])
def test_plan_has_single_scan_and_no_window(plan_of, job):
    plan = plan_of(job)
    assert plan.count("ReadSchema") == 1 and "Window" not in plan


@pytest.mark.parametrize("job", [counting.ecdf, combining.merge_on_keys])
def test_plan_has_no_single_partition_exchange_or_cross_join(
    plan_of, no_broadcast, job
):
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan_of(job))
