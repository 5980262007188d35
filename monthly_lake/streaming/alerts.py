"""Republication alerts as a stateful stream over publications.

Publications arrive in order of publication time. Per period, the state holds the latest real archive seen;
a new real archive of a period with state raises an alert naming the archive it replaces. First
publications, 404s and error pages raise nothing. State lives in the query checkpoint, so a restart
continues where it stopped.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from monthly_lake.sources.lines import is_real_archive

RELEASE_SCHEMA = (
    "release_id long, period string, archive_name string, revision int, published_at timestamp_ntz, "
    "http_status int, content_type string"
)
ALERT_SCHEMA = "period string, release_id long, revision int, published_at timestamp_ntz, replaces_release_id long"
STATE_SCHEMA = "latest long"


def _alerts(key, batches, state):
    latest = state.get[0] if state.exists else None
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["published_at", "release_id"])
    out = []
    for r in rows.itertuples(index=False):
        if latest is not None:
            out.append((r.period, r.release_id, r.revision, r.published_at, latest))
        latest = r.release_id
    state.update((latest,))
    yield pd.DataFrame(out, columns=["period", "release_id", "revision", "published_at", "replaces_release_id"])


def republication_alerts(releases: DataFrame) -> DataFrame:
    """Streaming alerts from a stream of publications (append mode)."""
    real = releases.where(is_real_archive()).select("period", "release_id", "revision", "published_at")
    return real.groupBy("period").applyInPandasWithState(
        _alerts, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_republication_alerts(
    spark: SparkSession, releases_dir: str, output_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Read publications dropped as Parquet files into ``releases_dir`` and append alerts to ``output_dir``."""
    source = spark.readStream.schema(RELEASE_SCHEMA).parquet(releases_dir)
    writer = (
        republication_alerts(source)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
