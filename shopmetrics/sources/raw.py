"""Landing feeds as raw payloads, dead letters, and load bookkeeping."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions.json import strip_white
from shopmetrics.sources.feeds import EVENTS, Feed

RAW_COLUMNS = ("payload", "source_file", "loaded_at")
RAW_EVENT_COLUMNS = ("source_file", "line_no", "payload", "loaded_at")
DEAD_LETTER_COLUMNS = ("source_file", "line_no", "line", "reason")


def land_records(records: DataFrame, feed: Feed, loaded_at: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    """Wrap each CSV feed record, uncleaned, as a JSON object payload.

    Every field is a key holding its text exactly as delivered, or JSON null;
    no key is omitted and nothing is typed or trimmed. ``keep`` lists extra
    columns carried along (for example the arrival time).
    """
    payload = F.to_json(F.struct(*[F.col(f) for f in feed.fields]), {"ignoreNullFields": "false"})
    return records.select(
        payload.alias("payload"), "source_file", F.lit(loaded_at).cast("timestamp").alias("loaded_at"), *keep
    )


def unpack_records(raw: DataFrame, feed: Feed, keep: Sequence[str] = ("source_file",)) -> DataFrame:
    """The feed's text fields back out of raw payloads (inverse of :func:`land_records`)."""
    schema = ", ".join(f"`{f}` string" for f in feed.fields)
    parsed = F.from_json("payload", schema)
    return raw.select(*[parsed[f].alias(f) for f in feed.fields], *keep)


def land_click_lines(parsed_lines: DataFrame, loaded_at: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    """Good click lines as raw payloads: compact JSON of the parsed value.

    Values keep their parsed types, so a numeric ``event_id`` still lands.
    ``keep`` lists extra columns carried along (for example the arrival time).
    """
    return parsed_lines.where(F.col("payload").isNotNull()).select(
        "source_file",
        "line_no",
        F.to_json("payload").alias("payload"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        *keep,
    )


def dead_letters(parsed_lines: DataFrame) -> DataFrame:
    """Lines that are empty after trimming or not exactly one JSON value.

    The original, untrimmed text is kept; repeated rows appear as often as
    they occur.
    """
    return parsed_lines.where(F.col("payload").isNull()).select(
        "source_file",
        "line_no",
        "line",
        F.when(F.coalesce(strip_white("line"), F.lit("")) == "", "<empty line>").otherwise("invalid json").alias(
            "reason"
        ),
    )


def load_audit(records: dict[str, DataFrame], parsed_lines: DataFrame | None) -> DataFrame:
    """Per feed: records landed raw and records dead-lettered.

    CSV feeds land every record. Events land good lines and dead-letter the
    rest, so loaded + dead_lettered equals the feed's row count. Each feed is
    one aggregation over its own scan.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("loaded")).select(
            F.lit(name).alias("feed"), "loaded", F.lit(0).cast("bigint").alias("dead_lettered")
        )
        for name, df in records.items()
    ]
    if parsed_lines is not None:
        parts.append(
            parsed_lines.agg(
                F.count_if(F.col("payload").isNotNull()).alias("loaded"),
                F.count_if(F.col("payload").isNull()).alias("dead_lettered"),
            ).select(F.lit(EVENTS.name).alias("feed"), "loaded", "dead_lettered")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", F.col("loaded").cast("bigint"), F.col("dead_lettered").cast("bigint"))


def source_freshness(arrivals: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Per feed: the newest arrival time and its age in hours at ``as_of``.

    ``arrivals`` maps a feed name to a DataFrame with one ``arrival`` column.
    No thresholds are applied; the report only measures.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    parts = [
        df.agg(F.max("arrival").alias("newest_arrival")).select(F.lit(name).alias("feed"), "newest_arrival")
        for name, df in arrivals.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.unix_micros(as_of_col) - F.unix_micros("newest_arrival")).cast("double") / 3.6e9
    return out.select("feed", "newest_arrival", age.alias("age_hours"))


def write_dead_letters(spark: SparkSession, dead: DataFrame, root: str, feed: str, run_id: str) -> int:
    """Save a run's dead letters under ``feed=<feed>/run_id=<run>``, only if any.

    Earlier runs' folders are left as they are. The rows are counted while
    they are written; a run with none removes the empty folder it just made.
    Returns the number written.
    """
    from pyspark.sql import Observation

    from shopmetrics.sources import fs

    obs = Observation(f"dead_letters_{feed}_{run_id}")
    path = f"{root}/feed={feed}/run_id={run_id}"
    dead.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    rows = int(obs.get["rows"])
    if rows == 0:
        fs.delete_own(spark, path)
    return rows
