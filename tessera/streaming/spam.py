"""Streaming spam scoring.

Messages are read as a file stream with a declared schema, prepared with the
same stateless expressions as batch scoring, scored by the saved pipeline and
appended to a Parquet sink. The checkpoint records which input files were
committed, so a stop and restart neither loses nor repeats a message.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tessera.sources.schemas import schema_of


def run_stream_scoring(spark: SparkSession, source_dir: str, model: PipelineModel, lexicon,
                       sink: str, checkpoint: str, file_glob: str = "messages*.parquet",
                       max_files_per_trigger: int = 1) -> None:
    """Process every available input file of `source_dir` matching `file_glob`,
    then stop (availableNow trigger)."""
    from tessera.plans.spam import score_messages
    stream = (spark.readStream.schema(schema_of("messages"))
              .option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    query = (score_messages(model, stream, lexicon).writeStream.format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
