import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ringback.operators import skew
from ringback.operators.skew import (
    SALT_COLUMN,
    find_skewed_keys,
    filter_by_keys,
    salted_join,
)
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a sixth are null."""
    id_col = col("id")
    key_col = when(id_col % 3 == 0, 0).when(id_col % 6 != 1, id_col % 500)
    return spark.range(3000, numPartitions=8).select(key_col.alias("key"), id_col)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 400, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


def test_small_tables_have_no_skewed_keys(rows):
    assert not find_skewed_keys(rows, ["key"])


def test_sampling_detects_skewed_key_in_large_table(spark):
    id_col = col("id")
    large_df = spark.range(900_000).select(
        when(id_col % 3 == 0, -1).otherwise(id_col).alias("key")
    )
    skewed_keys = find_skewed_keys(large_df, ["key"])
    assert rows_of(large_df.where(skewed_keys.matches()).distinct()) == [(-1,)]


def test_finds_all_skewed_keys_with_many_shuffle_partitions(
    spark, small_keys_are_busy, configure
):
    configure("spark.sql.shuffle.partitions", 5000)
    keys_df = spark.range(100_000).select((col("id") % 10_000).alias("key"))
    skewed_keys = find_skewed_keys(keys_df, ["key"])
    assert (
        skewed_keys.complete and keys_df.where(skewed_keys.matches()).count() == 100_000
    )


def test_salting_distributes_skewed_keys_evenly(rows, small_keys_are_busy):
    salt_counts_df = (
        find_skewed_keys(rows, ["key"]).spread(rows).groupBy("key", SALT_COLUMN).count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] < 60


def test_salting_distributes_duplicate_rows(rows, small_keys_are_busy):
    duplicates_df = rows.select("key")
    salted_df = find_skewed_keys(duplicates_df, ["key"]).spread(duplicates_df)
    assert salted_df.where("key = 0").distinct().count() > 4


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(rows, lookup, small_keys_are_busy, how):
    joined_df = salted_join(rows, lookup, ["key"], how)
    assert_same_rows(rows_of(joined_df), rows_of(rows.join(lookup, "key", how)))


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [(skew.MAX_BROADCAST_BYTES, True), (100, False)]
)
def test_keys_are_broadcast_only_within_size_limit(
    rows,
    lookup,
    small_keys_are_busy,
    configure,
    monkeypatch,
    capsys,
    limit,
    is_broadcast,
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    filtered_df = filter_by_keys(rows, lookup.select("key"))
    filtered_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(rows_of(filtered_df), rows_of(rows.join(lookup, "key", "semi")))
