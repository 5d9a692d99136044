"""Derive string, array, date, numeric and map columns, and sort by derived values."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    lower,
    map_contains_key,
    map_keys,
    sort_array,
    sqrt,
    substring,
    to_date,
    transform,
    try_element_at,
    upper,
    when,
)

from modelyard.functions.arrays import remove_first
from modelyard.functions.numeric import band, clip, finite, floor_divide
from modelyard.functions.records import (
    json_integer,
    json_members,
    map_with,
    map_without,
)
from modelyard.functions.text import format_compact_timestamp, split_words
from modelyard.operators.ordering import descending_sort_keys, with_row_number
from modelyard.operators.selection import apply_to_rows
from modelyard.sources.catalog import read_table

RUBRIC_SCORE_COLUMNS = ("factual_correctness", "completeness", "safety", "readability")


def name_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive string and array columns from each passenger's name. Lengths and substrings count code points."""
    tokenized = (
        read_table(spark, data_dir, "passengers", spread=True)
        .withColumn("words", split_words("full_name"))
        .withColumn("last_word", try_element_at("words", lit(-1)))
    )
    return tokenized.select(
        "passenger_id",
        "words",
        "last_word",
        upper("full_name").alias("upper_name"),
        substring("full_name", 1, 3).alias("first_three"),
        lower(array_join("words", "_")).alias("slug"),
        concat("last_word", lit(" #"), "passenger_id").alias("badge"),
        sort_array("words").alias("sorted_words"),
        remove_first("words", "last_word").alias("other_words"),
        F.filter(
            transform("words", lambda word: F.length(word)), lambda length: length > 4
        ).alias("long_lengths"),
    )


def event_scalar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date, numeric and property columns per event. Invalid values yield null or a default, not an error."""
    events = read_table(spark, data_dir, "events", spread=True).withColumns(
        {"value": finite("value"), "members": json_members("props")}
    )
    quotient = floor_divide("value", 4)
    k = when(map_contains_key("members", "k"), json_integer("props", "k"))
    return events.select(
        "event_id",
        to_date("ts").alias("event_date"),
        format_compact_timestamp("ts").alias("stamp"),
        when(col("value") >= 0, sqrt("value")).alias("root"),
        log("value").alias("log_value"),
        clip("value", 0.0, 100.0).alias("clipped"),
        quotient.alias("quotient"),
        (col("value") - quotient * 4).alias("remainder"),
        coalesce(k, lit(-1)).alias("k"),
        sort_array(array_union(map_keys("members"), lit(["seen"]))).alias("prop_keys"),
    )


def event_property_items(
    spark: SparkSession, data_dir: str, excluded_key: str = "user"
) -> DataFrame:
    """Explode each event's properties into key-value rows, after setting ``type`` and removing ``excluded_key``."""
    events = read_table(spark, data_dir, "events", spread=True).withColumn(
        "members", json_members("props")
    )
    properties = map_without(
        map_with("members", "type", col("event_type")), excluded_key
    )
    return events.select("event_id", explode(properties))


def score_bands_sorted(
    spark: SparkSession,
    data_dir: str,
    pass_mark: int = 80,
    thresholds: Sequence[float] = (90, 80),
    bands: Sequence[str] = ("Excellent", "Good", "Needs Improvement"),
    rule: Callable[[pd.Series], str] | None = None,
) -> DataFrame:
    """Return each response's score out of 100, pass flag, band and global row number by descending score.

    If given, ``rule`` overrides the thresholds: it takes a row with the rubric scores and ``score``, and returns
    the band.
    """
    score = 5 * sum(col(name).cast("bigint") for name in RUBRIC_SCORE_COLUMNS)
    scored = read_table(spark, data_dir, "responses").select(
        "response_id", *RUBRIC_SCORE_COLUMNS, score.alias("score")
    )
    sort_keys = [*descending_sort_keys("score"), "response_id"]
    band_label = (
        apply_to_rows(rule, scored.columns, "string")
        if rule
        else band("score", thresholds, bands)
    )
    return with_row_number(
        scored.distinct(), [], sort_keys, "sort_position", sample=scored
    ).select(
        "response_id",
        "score",
        coalesce(col("score") >= pass_mark, lit(False)).alias("passed"),
        band_label.alias("band"),
        "sort_position",
    )
