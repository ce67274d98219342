"""Audits of producer messages: schema drift, retry duplicates and clock skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    json_object_keys,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    regexp_extract,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    zeroifnull,
    zip_with,
)

from playtally.functions.measures import row_count
from playtally.functions.time import (
    HOUR,
    MINUTE,
    to_micros,
    to_seconds,
    time_bucket_start,
)
from playtally.operators.codec import decode_plays
from playtally.schema import PLAY_FIELDS, PLAY_TYPES


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Count messages per field name and JSON type, with first and last seen times.

    Decoding silently drops unknown fields and nulls mistyped ones. This report exposes that schema
    drift: unknown fields have no ``declared_type``, and mistyped ones a different ``json_type``.
    Numbers are classified as 'int32', 'larger integer' or 'fraction'.

    A message with duplicate keys is counted only under those fields, as 'repeated'. A message that
    is not a JSON object is counted with a null field, as 'unparsed'.
    """
    payload = col("msg_value").cast("string")
    field_map = try_variant_get(try_parse_json(payload), "$", "map<string, variant>")
    keys = sort_array(json_object_keys(payload))
    adjacent_matches = zip_with(
        keys, F.slice(keys, 2, size(keys)), lambda a, b: when(a == b, a)
    )
    duplicate_keys = array_distinct(array_compact(adjacent_matches))

    def make_entry(field: Column, json_type: Column) -> Column:
        return struct(field.alias("field"), json_type.alias("json_type"))

    entries = coalesce(
        transform(
            map_entries(field_map),
            lambda item: make_entry(item.key, _json_type(item.value)),
        ),
        when(
            size(duplicate_keys) > 0,
            transform(duplicate_keys, lambda k: make_entry(k, lit("repeated"))),
        ),
        array(make_entry(lit(None).cast("string"), lit("unparsed"))),
    )
    declared_types = [
        "int32" if dtype == "int" else dtype for dtype in PLAY_TYPES.values()
    ]
    declared_type_map = map_from_arrays(lit(list(PLAY_TYPES)), lit(declared_types))
    return (
        messages.select("broker_time", inline(entries))
        .groupBy("field", "json_type")
        .agg(
            try_element_at(declared_type_map, col("field")).alias("declared_type"),
            row_count("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def count_duplicates_by_retention(
    messages: DataFrame, retention_minutes: Sequence[int] = (1, 10, 60, 1440)
) -> DataFrame:
    """Count the plays that would remain duplicated under each deduplication retention period."""
    retry_span = unix_micros(F.max("broker_time")) - unix_micros(F.min("broker_time"))
    retried_plays = (
        decode_plays(messages)
        .filter("song_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy(*PLAY_FIELDS)
        .agg((row_count() - 1).alias("retries"), retry_span.alias("span"))
        .filter("retries > 0")
    )
    report_rows = [
        struct(
            lit(minutes).alias("memory_minutes"),
            row_count("retried_plays"),
            zeroifnull(F.sum("retries")).alias("retries"),
            count_if(col("span") > to_micros(minutes * MINUTE)).alias("doubled_plays"),
        )
        for minutes in retention_minutes
    ]
    return retried_plays.agg(array(*report_rows).alias("report")).select(
        inline("report")
    )


def detect_clock_skew(
    messages: DataFrame, bucket_width: timedelta = 15 * MINUTE
) -> DataFrame:
    """Report, per hour, how many plays have an event time ahead of broker time, and by how much.

    One future-dated play advances the watermark for all producers, so even the smallest skew is
    reported. Plays are grouped by ``lead_minutes``, the skew rounded up to a multiple of
    ``bucket_width``, which exposes producers that send local time as UTC.
    """
    skew_micros = unix_micros("event_time") - unix_micros("broker_time")
    skew_bucket = greatest(ceil(skew_micros / to_micros(bucket_width)), lit(0))
    skew_stats = (
        decode_plays(messages)
        .filter("event_time IS NOT NULL")
        .groupBy(
            time_bucket_start("broker_time", HOUR).alias("hour_start"),
            ceil(skew_bucket * to_seconds(bucket_width) / to_seconds(MINUTE)).alias(
                "lead_minutes"
            ),
        )
        .agg(
            row_count("messages"),
            count_distinct(when(skew_micros > 0, col("user_id"))).alias("listeners"),
            (F.max(skew_micros) / 1e6).alias("greatest_lead_seconds"),
        )
    )
    share = col("messages") / F.sum("messages").over(Window.partitionBy("hour_start"))
    return skew_stats.withColumn("share", share).filter("lead_minutes > 0")


def _json_type(value: Column) -> Column:
    """Return a variant's JSON type, classifying numbers by whether they fit a 32-bit integer."""
    base_type = lower(regexp_extract(schema_of_variant(value), "[A-Z]+", 0))
    number = try_variant_get(value, "$", "double")
    is_bigint = base_type == "bigint"
    is_decimal_or_double = base_type.isin("decimal", "double")
    return (
        when(is_bigint & number.between(-(2**31), 2**31 - 1), "int32")
        .when(
            is_bigint | (is_decimal_or_double & (F.abs(number) >= 2.0**63)),
            "larger integer",
        )
        .when(is_decimal_or_double, "fraction")
        .when(base_type == "void", "null")
        .otherwise(base_type)
    )
