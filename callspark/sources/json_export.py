"""Export of stored calls as landing-shaped JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callspark.functions.timestamps import format_landing_timestamp
from callspark.schemas import RAW_CALL


def export_calls(stored: DataFrame, folder: str) -> DataFrame:
    """Write one JSON object per stored call (keys call_id, agent_name, timestamp and
    transcript_text, all strings) as JSON Lines files in ``folder``, and return the
    folder read back with the all-string call schema and each object's file name.

    JSON Lines keeps the file count proportional to the tasks, not to the calls.
    """
    docs = stored.select(
        "call_id",
        "agent_name",
        format_landing_timestamp(F.col("call_timestamp")).alias("timestamp"),
        "transcript_text",
    )
    docs.write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)
    back = stored.sparkSession.read.schema(RAW_CALL).json(folder)
    return back.select("*", F.col("_metadata.file_name").alias("file_name"))
