"""Search sessions: a country's requests without a longer pause between them.

`search_sessions` gives the same result for a stored table and for a stream. The stream keeps only open
sessions in its state. A session is written once, when the requests that arrive are too late to extend it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.dates import utc_instant

#: Requests with a pause of up to this length, the length itself included, belong together.
PAUSE = "30 minutes"
#: The time of a request that closes all sessions, later than any real one.
END_OF_INPUT = "9000-01-01 00:00:00"


def search_sessions(requests: DataFrame) -> DataFrame:
    """(country, session_start, session_end, requests) of each session of a request table or stream.

    The country is taken as written, a null one has sessions of its own. A single request is a session with
    equal start and end. A stream must bring the requests in order of `requested_at`.
    """
    timed = requests.select("country", "requested_at", utc_instant("requested_at").alias("instant")).withWatermark("instant", "0 seconds")
    return timed.groupBy("country", F.session_window("instant", PAUSE)).agg(
        F.min("requested_at").alias("session_start"), F.max("requested_at").alias("session_end"), F.count(F.lit(1)).alias("requests")
    ).drop("session_window")


def closing_request(requests: DataFrame) -> DataFrame:
    """A row like those of `requests` that closes all open sessions once a stream has read it.

    For a finished input only, since later requests would count as late. The row's own session stays open
    and is never written.
    """
    row = requests.sparkSession.range(1)
    end = {"requested_at": F.lit(END_OF_INPUT)}
    return row.select(*(end.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in requests.schema))


def write_sessions(requests: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the closed sessions of a request stream to a Parquet table, going on from the last committed batch."""
    writer = search_sessions(requests).writeStream.format("parquet").outputMode("append")
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path)
