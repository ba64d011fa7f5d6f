"""Parse and validate raw messages and rows into actions for the detectors.

An action has ``unix_time``, ``category_id``, ``ip``, ``type`` and the event time ``ts``. It only needs
a non-null IP and a plausible timestamp. Strings are never trimmed or case-folded.
All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions import wire
from clicksieve.functions.wire import ACTION_FIELDS, is_plausible_time
from clicksieve.plans.skew import add_optimizer_barrier

ACTION_COLUMNS = (*ACTION_FIELDS, "ts")


def with_event_time(df: DataFrame) -> DataFrame:
    """Add the timestamp column ``ts`` from ``unix_time``; null where the time is implausible."""
    unix_time = F.col("unix_time")
    return df.withColumn(
        "ts", F.timestamp_seconds(F.when(is_plausible_time(unix_time), unix_time))
    )


def filter_valid_actions(df: DataFrame) -> DataFrame:
    """Filter typed rows to valid actions and add ``ts``. The predicate is pushed down to the scan."""
    return with_event_time(
        df.filter(F.col("ip").isNotNull() & is_plausible_time(F.col("unix_time")))
    )


def validate_messages(
    messages: DataFrame, max_lead_seconds: int | None = None
) -> DataFrame:
    """Parse each message's ``value`` into the ``ACTION_SCHEMA`` fields and record any error in ``problem``.

    ``problem`` is the first match among ``empty``, ``malformed`` (not a single UTF-8 JSON object),
    ``bad_time``, ``no_ip`` and ``ahead`` (event time over ``max_lead_seconds`` after ``arrived_at``). Bad input
    never fails the job. Only invalid messages keep their ``value``; for valid ones the parsed fields replace it.
    """

    def is_ahead(action: Column) -> Column:
        if max_lead_seconds is None:
            return F.lit(False)
        return action["unix_time"] > F.unix_seconds("arrived_at") + max_lead_seconds

    value = F.col("value")
    canonical_action = F.col("_cut")
    body = F.col("_body")
    parsed_json = F.col("_reading")
    line = value.cast("string")
    json_action = wire.extract_action(parsed_json)
    problem = (
        F.when(
            canonical_action.isNotNull(), F.when(is_ahead(canonical_action), "ahead")
        )
        .when(value.isNull() | (body == ""), "empty")
        .when(
            ~wire.is_complete_action(parsed_json) & ~wire.is_valid_json(body, "{"),
            "malformed",
        )
        .when(
            ~F.coalesce(is_plausible_time(json_action["unix_time"]), F.lit(False)),
            "bad_time",
        )
        .when(json_action["ip"].isNull(), "no_ip")
        .when(is_ahead(json_action), "ahead")
    )
    # Fast path: null out the value of valid canonical lines once parsed, so the JSON parser skips them.
    validated = (
        messages.withColumn(
            "_cut",
            F.when(wire.is_canonical_line(line), wire.parse_canonical_line(line)),
        )
        .withColumn(
            "value",
            F.when(canonical_action.isNull() | is_ahead(canonical_action), value),
        )
        .withColumn("_body", wire.strip_array_punctuation(F.try_validate_utf8(line)))
        .withColumn("_reading", wire.read_action(body))
        .select(
            *messages.columns,
            F.coalesce(canonical_action, json_action).alias("_action"),
            problem.alias("problem"),
        )
    )
    # Without the optimizer barrier, each downstream filter on a field would parse the message again.
    parsed = add_optimizer_barrier(validated, ["_action", "problem"]).select(
        *messages.columns, "_action.*", "problem"
    )
    return with_event_time(parsed).withColumn(
        "value", F.when(F.col("problem").isNotNull(), value)
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid actions from the output of ``validate_messages``."""
    return validated.filter(F.col("problem").isNull()).drop("problem", "value")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original bytes and ``problem``."""
    return validated.filter(F.col("problem").isNotNull()).drop(*ACTION_COLUMNS)


def parse_actions(messages: DataFrame) -> DataFrame:
    """Parse raw messages into valid actions, preserving the other message columns."""
    return accepted(validate_messages(messages))


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Reparse quarantined messages like ``validate_messages``, with lenient timestamp and IP handling.

    A missing or null ``ip`` falls back to the ``IP`` field. A timestamp may be quoted or have a fractional
    part, which is truncated; values of 10^12 or more are treated as milliseconds. ``problem`` is cleared
    for messages that are valid after these repairs and left unchanged for the rest.
    """
    body, parsed_json = F.col("_body"), F.col("_read")
    digits = F.regexp_extract(
        wire.get_json_field_literal(body, "unix_time"), r"\A([0-9]+)(\.[0-9]+)?\z", 1
    )
    raw_time = F.col("_stamp")
    repaired = (
        quarantined.withColumn(
            "_body",
            wire.strip_array_punctuation(
                F.try_validate_utf8(F.col("value").cast("string"))
            ),
        )
        .withColumn("_body", F.when(wire.is_valid_json(body, "{"), body))
        .withColumn(
            "_read", F.from_json(body, "category_id string, ip string, type string")
        )
        .withColumn("_stamp", digits.try_cast("long"))
        .select(
            *quarantined.columns,
            F.when(raw_time >= 10**12, F.expr("_stamp div 1000"))
            .otherwise(raw_time)
            .alias("unix_time"),
            parsed_json["category_id"].alias("category_id"),
            F.coalesce(parsed_json["ip"], F.from_json(body, "IP string")["IP"]).alias(
                "ip"
            ),
            parsed_json["type"].alias("type"),
        )
    )
    is_valid = F.col("ip").isNotNull() & F.col("ts").isNotNull()
    return with_event_time(add_optimizer_barrier(repaired, ACTION_FIELDS)).withColumn(
        "problem", F.when(~is_valid, F.col("problem"))
    )
