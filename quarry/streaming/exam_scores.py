"""Scores exams with a stored classifier as they arrive in a folder, each exam exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.streaming.arrivals import limit_batches


def store_model(model, model_dir: str) -> None:
    """Save a fitted pipeline. Fails if the folder already holds one."""
    model.write().save(model_dir)


def score_exams(exams: DataFrame, model, id_column: str = "exam_id") -> DataFrame:
    """``exam_id, score, prediction``: the model's probability of label 1, and 1.0 where it exceeds one half.

    Only the columns that the model was trained on are read. An exam that lacks one of them is kept, with
    NULL for both results.
    """
    from pyspark.ml.functions import vector_to_array

    features = model.stages[0].getInputCols()
    complete = F.lit(True)
    for name in features:
        complete &= F.col(name).isNotNull()
    filled = exams.select(id_column, complete.alias("_complete"),
                          *[F.coalesce(F.col(name), F.lit(0.0)).alias(name) for name in features])
    score = F.when(F.col("_complete"), vector_to_array("probability")[1])
    return model.transform(filled).select(id_column, score.alias("score")).select(
        "*", F.when(F.col("score") > 0.5, 1.0).when(F.col("score").isNotNull(), 0.0).alias("prediction"))


def start_exam_scores(spark: SparkSession, source_dir: str, schema: StructType, model_dir: str,
                      checkpoint_dir: str, out_dir: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Start the stream and return its ``StreamingQuery``.

    ``checkpoint_dir`` records which files each batch read. ``out_dir`` lists the files of every finished
    batch, and Spark's readers follow that list: what a stopped batch left behind is not read, and its
    exams are scored again after the restart.
    """
    from pyspark.ml import PipelineModel

    reader = limit_batches(spark.readStream.schema(schema), max_files_per_trigger)
    scores = score_exams(reader.parquet(source_dir), PipelineModel.load(model_dir))
    writer = scores.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_dir)


def read_exam_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """All scores of finished batches."""
    return spark.read.parquet(out_dir)
