"""Tests that splits, folds, samples and batches are exactly sized, unbiased and independent of partitioning."""

import math

import pytest
from pyspark.sql.functions import avg, col, isnull, when

from modelyard.operators import sampling
from modelyard.operators.splitting import (
    stratified_kfold_split,
    allocate_proportionally,
    ratio_split,
    split_by_quota,
    three_way_split,
    train_test_split,
)
from modelyard.plans.features.sampling import (
    balanced_sample,
    capped_sample,
)
from modelyard.sources.datasets import GARMENTS
from tests.support import (
    read_complete_vectors,
    read_rows,
    collect_sorted_records,
    write_table,
)


@pytest.fixture(scope="module")
def examples(spark):
    label = (
        when(col("id") < 2, "rare")
        .when(col("id") % 3 == 0, "b")
        .when(col("id") < 2990, "a")
    )
    return spark.range(3001).withColumn("label", label)


def get_split_counts(df, split) -> dict:
    count_rows = df.dropna().groupBy("label", split.column).count().collect()
    counts = {(label, part): count for label, part, count in count_rows}
    return {
        label: [counts.get((label, part), 0) for part in split.parts]
        for label in split.classes
    }


def test_allocation_uses_largest_remainder_and_breaks_ties_by_class_order():
    assert allocate_proportionally({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    assert allocate_proportionally({0: 1, 1: 6, 2: 3}, 3) == {0: 0, 1: 2, 2: 1}
    assert allocate_proportionally({}, 0) == {}


def test_split_sizes_match_quotas_exactly(examples):
    n = examples.dropna().count()
    three_way = three_way_split(examples, "id", "label")
    train_test = train_test_split(examples, "id", "label", 0.2, val_of_rest=0.1)
    assert get_split_counts(examples, three_way) == three_way.quotas
    assert get_split_counts(examples, train_test) == train_test.quotas
    assert (three_way.size(), three_way.size("test")) == (
        n,
        math.ceil(math.ceil(0.3 * n) / 2),
    )
    assert (train_test.size("test"), train_test.size("val")) == (
        math.ceil(n / 5),
        math.ceil((n - math.ceil(n / 5)) / 10),
    )
    assert examples.where(isnull("label") & three_way.column.isNotNull()).isEmpty()


def test_bucket_refinement_finds_same_split_boundaries(examples):
    def allocate_quotas(class_sizes):
        return {
            label: [size // 3, 0, size - size // 3]
            for label, size in class_sizes.items()
        }

    direct, refined = (
        split_by_quota(examples, "id", "label", "xyz", allocate_quotas, max_rows=limit)
        for limit in (10**6, 1)
    )
    assert get_split_counts(examples, refined) == refined.quotas
    assert examples.where(direct.column != refined.column).isEmpty()


def test_split_depends_on_seed_not_partitioning_or_id_order(examples):
    split_col = three_way_split(examples, "id", "label").column
    assert examples.where(
        split_col != three_way_split(examples.repartition(5), "id", "label").column
    ).isEmpty()
    assert (
        examples.where(
            split_col != three_way_split(examples, "id", "label", seed=1).column
        ).count()
        > 1000
    )
    assert examples.where(split_col == "test").agg(avg("id")).first()[
        0
    ] == pytest.approx(1500, abs=150)


def test_applying_split_does_not_shuffle(examples, capsys):
    examples.select(three_way_split(examples, "id", "label").column).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_ratio_split_floors_floating_point_sizes(spark):
    split = ratio_split(spark.range(90).select(col("id").cast("string")), "id")
    assert [split.size(part) for part in split.parts] == [62, 13, 15]


def test_invalid_split_parameters(examples):
    with pytest.raises(ValueError, match="between 0 and 1"):
        ratio_split(examples, "id", train=0.9, val=0.2)
    with pytest.raises(ValueError, match="two folds"):
        stratified_kfold_split(examples, "id", "label", folds=1)


def test_balanced_sample_uses_replacement_only_for_small_classes(spark, medium_tables):
    ids, _, labels = read_complete_vectors(medium_tables, GARMENTS)
    rows = collect_sorted_records(
        balanced_sample(spark, medium_tables), "label", "slot"
    )
    assert {row["with_replacement"] for row in rows} == {True, False}
    for label in range(10):
        class_rows, source_ids = [row for row in rows if row["label"] == label], set(
            ids[labels == label]
        )
        sampled_ids = {row["image_id"] for row in class_rows}
        assert [row["slot"] for row in class_rows] == list(range(1, 81))
        assert {(row["class_size"], row["with_replacement"]) for row in class_rows} == {
            (len(source_ids), len(source_ids) < 80)
        }
        assert sampled_ids <= source_ids
        assert (
            len(sampled_ids) == 80
            if len(source_ids) >= 80
            else len(sampled_ids) > len(source_ids) / 2
        )


@pytest.mark.parametrize("size", [50, 5000])
def test_capped_sample_top_k_and_ranking_strategies_match(
    spark, small_tables, monkeypatch, size
):
    names = {
        row["passenger_id"]: row["full_name"]
        for row in read_rows(small_tables, "passengers")
    }
    rows = collect_sorted_records(capped_sample(spark, small_tables, size), "slot")
    assert [row["slot"] for row in rows] == list(range(1, min(size, len(names)) + 1))
    assert len({row["passenger_id"] for row in rows}) == len(rows)
    assert all(
        (row["full_name"], row["n_source"]) == (names[row["passenger_id"]], len(names))
        for row in rows
    )
    monkeypatch.setattr(sampling, "MAX_TOP_K_ROWS", 10)
    assert (
        collect_sorted_records(capped_sample(spark, small_tables, size), "slot") == rows
    )
