"""Test the generic operators against brute-force implementations and under data skew."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from notegauge.operators import rollups, sampling, series
from notegauge.operators.grouping import most_frequent, deduplicate_by_min
from notegauge.operators.joins import lookup
from notegauge.operators.keywords import KeywordMatcher
from notegauge.operators.ordering import number_rows, ntile_from_position, with_rank
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("nulls_equal", [False, True])
def test_lookup_matches_join_semantics(request, session, how, nulls_equal):
    spark = request.getfixturevalue(session)
    keys = [1] * 60 + [None] * 40 + list(range(50))
    names = {key: f"name {key}" for key in [None, *range(30)]}
    df = make_df(spark, "key bigint", [(key,) for key in keys])
    lookup_df = make_df(spark, "key int, name string", names.items())

    joined_rows = [
        (key, names.get(key) if key is not None or nulls_equal else None)
        for key in keys
    ]
    expected = [row for row in joined_rows if how == "left" or row[1]]
    assert_same_rows(
        lookup(df, lookup_df, "key", how, nulls_equal=nulls_equal).collect(), expected
    )


@pytest.mark.parametrize("crowded_key", [7, None])
def test_lookup_spreads_identical_rows_of_skewed_key_across_partitions(
    shuffling_spark, crowded_key
):
    key = F.when(F.col("id") % 3 > 0, F.lit(crowded_key)).otherwise(F.col("id"))
    df = shuffling_spark.range(30_000, numPartitions=32).select(key.alias("key"))
    lookup_df = shuffling_spark.range(30_000).select(F.col("id").alias("key"), "id")
    partition_sizes = (
        lookup(df, lookup_df, "key").groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(count for _, count in partition_sizes) == 30_000
    assert max(count for _, count in partition_sizes) < 15_000


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="left"):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_row_numbers_are_consecutive_across_range_partitions(shuffling_spark):
    values = random.Random(3).sample(range(-(10**6), 10**6), 5000)
    df = make_df(shuffling_spark, "value bigint", [(value,) for value in values])
    numbered = number_rows(df, [F.desc("value")], "position", first=101)
    assert len(numbered.rows.inputFiles()) > 1
    assert numbered.total == 5000
    expected = enumerate(sorted(values, reverse=True), start=101)
    assert_same_rows(collect_sorted_rows(numbered.rows, "position", "value"), expected)


@pytest.mark.parametrize("total", [1, 4, 5, 7, 12, 103])
def test_ntile_from_position_matches_spark_ntile(spark, total):
    positions_df = spark.range(1, total + 1)
    ntiles_df = positions_df.select(
        ntile_from_position(F.col("id"), total, 5),
        F.ntile(5).over(Window.orderBy("id")),
    )
    assert all(actual == expected for actual, expected in ntiles_df.collect())


@pytest.mark.parametrize("dense", [False, True])
def test_with_rank_counts_higher_scores_across_score_buckets(spark, dense):
    rng = random.Random(4)
    scores = [-70_000, -1, 0, 65_535, 65_536, *rng.sample(range(10**6), 30)]
    rows = [
        (n, rng.choice(["a", "a", "b", None]), rng.choice(scores)) for n in range(300)
    ]

    def expected_rank(group, score):
        higher_scores = [
            other
            for _, other_group, other in rows
            if other_group == group and other > score
        ]
        return 1 + len(set(higher_scores) if dense else higher_scores)

    df = make_df(spark, "id int, team string, score bigint", rows)
    ranked_df = with_rank(df, F.col("score"), "rank", ["team"], dense=dense)
    assert_same_rows(
        ranked_df.collect(), [(*row, expected_rank(*row[1:])) for row in rows]
    )


def test_with_rank_ranks_against_reference_rows(spark):
    df = make_df(spark, "score bigint", [(0,), (5,), (6,), (9,)])
    reference_df = make_df(spark, "score bigint", [(5,), (7,), (7,)])
    ranked_df = with_rank(df, F.col("score"), "rank", dense=True, among=reference_df)
    assert collect_sorted_rows(ranked_df) == [(0, 3), (5, 2), (6, 2), (9, 1)]


@pytest.mark.parametrize(("kind", "other"), [("double", 2.5), ("string", "text")])
def test_deduplicate_by_min_keeps_whole_row_including_nulls(spark, kind, other):
    rows = [(None, 4, other), (None, 3, None), (1, 2, None), (1, 1, other)]
    deduplicated_df = deduplicate_by_min(
        make_df(spark, f"key int, id int, payload {kind}", rows), ["key"], "id"
    )
    assert collect_sorted_rows(deduplicated_df) == [(1, 1, other), (None, 3, None)]


def test_most_frequent_breaks_ties_by_value_with_nulls_last(spark):
    rows = [(1, "b", 2), (1, "a", 2), (1, None, 2), (2, None, 3), (2, "a", 2)]
    grouped = make_df(spark, "team int, word string, votes bigint", rows).groupBy(
        "team"
    )
    modes_df = grouped.agg(most_frequent("word", F.col("votes")).alias("word"))
    assert collect_sorted_rows(modes_df) == [(1, "a"), (2, None)]


def test_distinct_counts_match_count_distinct_at_all_grains(spark):
    rng = random.Random(6)
    collision_prone_keys = [None, "", "-", "1:-", "0:", "a", "a-"]
    rows = [
        (*rng.choices(collision_prone_keys, k=2), rng.choice([None, *range(30)]))
        for _ in range(400)
    ]
    df = make_df(spark, "left string, right string, id int", rows)
    grains = {
        "both": ["left", "right"],
        "left": ["left"],
        "right": ["right"],
        "none": [],
    }
    totals_df = rollups.aggregate_at_grains(
        df, grains, F.count_distinct(F.struct("id")).alias("expected")
    )
    counts = rollups.with_distinct_count(totals_df, df, grains, "id", "ids").collect()
    assert len(counts) == 64 and all(row.ids == row.expected for row in counts)


def test_exact_sampling_selects_rows_with_lowest_hashes(spark):
    ids_df = spark.range(-25_000, 25_000)
    sizes = {"none": 0, "one": 1, "some": 1234, "all": 50_000}
    flagged_df = ids_df.withColumns(
        sampling.exact_sample_conditions(ids_df, "id", 42, sizes)
    )
    assert flagged_df.agg(*map(F.count_if, sizes)).first() == tuple(sizes.values())
    expected_df = ids_df.orderBy(sampling.sampling_hash("id", 42, "some")).limit(1234)
    assert collect_sorted_rows(
        flagged_df.where(F.col("some")), "id"
    ) == collect_sorted_rows(expected_df)


def test_exact_sampling_rejects_duplicate_keys_and_oversized_samples(spark):
    duplicates_df = make_df(spark, "id bigint", [(1,), (1,)])
    with pytest.raises(ValueError, match="not unique"):
        sampling.exact_sample_conditions(duplicates_df, "id", 42, {"half": 1})
    with pytest.raises(ValueError, match="more rows"):
        sampling.exact_sample_conditions(duplicates_df, "id", 42, {"extra": 3})


@pytest.mark.parametrize("most_inline", [256, 1])
@pytest.mark.parametrize("catch_all", [[], [("", 9)]])
def test_keywords_match_substrings_by_priority(spark, most_inline, catch_all):
    keywords = [
        ("Ache", 3),
        ("HEADACHE", 1),
        ("é%", 2),
        ("ache", 5),
        ("😀\n.", 4),
        *catch_all,
    ]
    texts = [
        "an ache, a headache",
        "x" * 5000 + " ACHE",
        "É%",
        "e%",
        "😀😀\n.",
        "😀\n!",
        "",
        None,
    ]

    def expected_priority(text):
        if text is None:
            return None
        return min(
            (rank for word, rank in keywords if word.lower() in text.lower()),
            default=None,
        )

    keywords_df = make_df(spark, "word string, rank int", keywords)
    matcher = KeywordMatcher(keywords_df, "word", "rank", most_inline)
    matched_df = matcher.match(
        make_df(spark, "id int, text string", enumerate(texts)), key="id"
    )
    assert collect_sorted_rows(matched_df) == [
        (text_id, expected_priority(text)) for text_id, text in enumerate(texts)
    ]


def test_keyword_candidate_join_does_not_shuffle_text_column(shuffling_spark, capsys):
    keywords_df = make_df(shuffling_spark, "word string, rank int", [("asthma", 1)])
    texts_df = make_df(shuffling_spark, "id int, text string", [(1, "mild asthma")])
    matcher = KeywordMatcher(keywords_df, "word", "rank", most_inline=0)
    matcher._candidates(texts_df, "id").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_missing_periods_are_filled_with_null_rows(spark):
    monthly_df = make_df(
        spark, "month date, visits int", [(date(2024, 2, 1), 7), (date(2023, 11, 1), 5)]
    )
    assert collect_sorted_rows(
        series.fill_missing_periods(monthly_df, "month", "month")
    ) == [
        (date(2023, 11, 1), 5),
        (date(2023, 12, 1), None),
        (date(2024, 1, 1), None),
        (date(2024, 2, 1), 7),
    ]


def test_sampling_hash_is_unbiased_across_ids(spark):
    seeds = range(300)
    min_hash_ids_df = spark.range(6).agg(
        *[F.min_by("id", sampling.sampling_hash("id", s, "x")) for s in seeds]
    )
    selection_counts = Counter(min_hash_ids_df.first())
    assert len(selection_counts) == 6 and all(
        30 <= count <= 70 for count in selection_counts.values()
    )
