"""Final daily figures per service from a feed whose lateness is bounded.

Each service's day is one event-time window. Spark keeps only the days that may
still receive lines; once the watermark passes a day, its row is written once
and its state is freed, so no stored history is read and state does not grow
with the feed. The price is that days within the allowed lateness of the newest
line are not out yet, and that lines later than that are left out. Where late
lines must always correct their day, use ``service_daily.stream_service_daily``.
``late_lines`` tells whether a run left any out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.kpis import daily_figures, valid_sale

SECONDS_PER_DAY = 86400


def daily_windows(lines: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Daily figures per clinic and service over one-day windows of ``txn_date``.

    Days are counted from the epoch, so that the session's time zone never moves
    a line to another day. Lines without a date belong to no day and are left out, as in ``kpis.service_daily``.
    """
    at = F.timestamp_seconds(F.unix_date("txn_date") * SECONDS_PER_DAY)
    sales = lines.where(valid_sale() & F.col("txn_date").isNotNull()).withColumn("sold_at", at)
    days = (sales.withWatermark("sold_at", lateness)
            .groupBy("clinic_id", "service_code", F.window("sold_at", "1 day").alias("span"))
            .agg(*daily_figures()))
    day = F.date_from_unix_date((F.unix_seconds("span.start") / SECONDS_PER_DAY).cast("int"))
    return days.select("clinic_id", "service_code", day.alias("day"), *days.columns[3:])


def stream_daily_windows(lines: DataFrame, table_dir: str, checkpoint_dir: str, lateness: str = "7 days",
                         available_now: bool = True) -> StreamingQuery:
    """Append every finished day to Parquet; a restart goes on from the checkpoint and writes no day twice."""
    writer = (daily_windows(lines, lateness).writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def late_lines(query: StreamingQuery) -> int:
    """Groups of lines that arrived after their day was written, over the progress reports Spark still holds."""
    return sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])
