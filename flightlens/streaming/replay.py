"""Replay of a stored table through a streaming job, for backfills and deployment dry runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flightlens.sources.tables import read_table
from flightlens.storage import folders
from flightlens.storage.workspace import temporary_scratch_path
from flightlens.streaming.base import StreamJob

# The column that defines each table's arrival order.
_ARRIVAL_ORDER_COLUMNS = {
    "flights": "reported_at",
    "trip_requests": "requested_at",
    "flight_lines": "line_id",
}


def replay(job: StreamJob, data_dir: str, num_chunks: int = 3) -> DataFrame:
    """Replay the job's full source table in arrival order and return the job's result.

    The table is split into ``num_chunks`` chunks. The job stops after each chunk and restarts from
    its checkpoint for the next, as it does when run on a schedule.
    """
    spark = job.spark
    source_df = read_table(spark, data_dir, job.source).withColumn(
        "arrival", col(_ARRIVAL_ORDER_COLUMNS[job.source]).cast("double")
    )
    boundaries = source_df.approxQuantile(
        "arrival", [n / num_chunks for n in range(1, num_chunks)], 0.01
    )
    chunk_id_col = sum(
        ((col("arrival") > boundary).cast("int") for boundary in boundaries), lit(1)
    )
    chunked_df = source_df.select(*job.columns, chunk_id_col.alias("delivery"))

    with temporary_scratch_path(spark, "replay") as scratch_path:
        input_path = f"{scratch_path}/inbox"
        folders.make_directory(spark, input_path)
        chunked_df.write.partitionBy("delivery").parquet(f"{scratch_path}/waiting")
        reader = spark.readStream.schema(chunked_df.drop("delivery").schema)
        for chunk_id in range(1, num_chunks + 1):
            pending_path = f"{scratch_path}/waiting/delivery={chunk_id}"
            if folders.exists(spark, pending_path):
                folders.publish(spark, pending_path, f"{input_path}/{chunk_id}")
            job.catch_up(reader.parquet(input_path, recursiveFileLookup=True))
    return job.result()
