"""Weather lookup: one request per row, either against a table of recorded answers or through a
fetch function run in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from pyrocell.functions.grid import is_missing
from pyrocell.functions.json_codec import with_weather_measures
from pyrocell.functions.urls import build_request_url
from pyrocell.operators.dedup import greatest_row_per_key


def recorded_answers(responses: DataFrame) -> DataFrame:
    """The answer per point from recorded responses: the newest successful one (ties: greatest id)."""
    ok = responses.where((F.col("status") == 200) & ~is_missing("request_lat") & ~is_missing("request_lon"))
    newest = greatest_row_per_key(ok, ["request_lat", "request_lon"], ["fetched_at", "response_id"], ["body"])
    return newest.select(F.col("request_lat").alias("_lat"), F.col("request_lon").alias("_lon"), "body")


def lookup_by_answers(points: DataFrame, answers: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Every point row with ``ok`` and the four measures; a failed lookup keeps the row with nulls.

    An equi-join on the exact point (one answer per point), so a repeated point is simply
    answered again; points with a null or NaN coordinate never match.
    """
    joined = points.join(answers, (points[lat] == answers["_lat"]) & (points[lon] == answers["_lon"]), "left")
    kept = joined.select(*[points[c] for c in points.columns], F.col("body").isNotNull().alias("ok"), "body")
    return with_weather_measures(kept, "body").drop("body")


FETCH_SCHEMA = T.StructType([T.StructField("status", T.LongType()), T.StructField("body", T.StringType())])


def lookup_with(df: DataFrame, fetch: Callable[[str], tuple[int, str | None]], url_col: str = "url",
                partitions: int | None = None, on_error: str = "fail") -> DataFrame:
    """Call ``fetch(url) -> (status, body)`` once per row on the executors, in Arrow batches.

    ``fetch`` owns timeouts, retries and rate limits and never sees the key in a column.  With
    ``on_error="fail"`` a non-200 answer or an exception fails the task; with ``"null"`` the row
    is kept with a null body.  Spark may rerun a task, so write the result once before anything
    reads it.  ``partitions`` spreads the calls over that many tasks.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    src = df.repartition(partitions) if partitions else df
    out_schema = T.StructType(src.schema.fields + FETCH_SCHEMA.fields)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies = [], []
            for url in pdf[url_col]:
                try:
                    status, body = fetch(url)
                except Exception:
                    if on_error == "fail":
                        raise
                    status, body = None, None
                if status != 200 and on_error == "fail":
                    raise RuntimeError(f"lookup failed with status {status}")
                body = body if status == 200 else None
                statuses.append(status)
                bodies.append(body)
            yield pdf.assign(status=pd.array(statuses, dtype="Int64"), body=bodies)

    return src.mapInPandas(call, out_schema)


#: Answers points: rows with ``latitude`` and ``longitude`` in, the same rows with ``status`` and ``body`` out.
LookupService = Callable[[DataFrame], DataFrame]


def recorded_service(responses: DataFrame) -> LookupService:
    """Answer from recorded responses: a successful one before all others, then the newest (ties: greatest id).

    A null coordinate is a point like any other.  Points never answered get a null status and body.
    """
    values = F.struct((F.col("status") == 200).alias("ok"), "fetched_at", "response_id", "status", "body")
    best = responses.groupBy(F.col("request_lat").alias("_lat"), F.col("request_lon").alias("_lon")).agg(F.max(values).alias("_answer"))

    def answer(points: DataFrame) -> DataFrame:
        same = points["latitude"].eqNullSafe(best["_lat"]) & points["longitude"].eqNullSafe(best["_lon"])
        return points.join(best, same, "left").select(*[points[c] for c in points.columns], "_answer.status", "_answer.body")

    return answer


def live_service(fetch: Callable[[str], tuple[int, str | None]], base_url: str, partitions: int | None = None) -> LookupService:
    """Answer by calling ``fetch(url)`` on the executors; a call that fails leaves a null status or body."""

    def answer(points: DataFrame) -> DataFrame:
        asked = points.withColumn("_url", build_request_url(base_url, F.col("latitude"), F.col("longitude")))
        return lookup_with(asked, fetch, "_url", partitions, on_error="null").drop("_url")

    return answer
