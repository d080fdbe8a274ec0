"""End-to-end pipeline from monitor readings to the vector collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators.encoders import Encoder, get_configured_encoder
from wardwatch.plans.publishing import publish
from wardwatch.plans.vectorize import COLLECTION, load_collection
from wardwatch.sources.collection import Collection, PointSink
from wardwatch.sources.datasets import METRIC_CODES, READINGS
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.scratch import create_scratch_dir
from wardwatch.sources.topics import FolderTopic, Topic
from wardwatch.streaming.anomalies import ANOMALIES, store_anomalies
from wardwatch.streaming.subscription import Subscription


def run_all_stages(
    readings: DataFrame,
    metric_codes: DataFrame,
    topic: Topic,
    lakehouse: Lakehouse,
    sink: PointSink,
    encoder: Encoder,
) -> int:
    """Chain publish, detect and vectorize via their stored outputs, and return the point count."""
    publish(readings, metric_codes, topic)
    store_anomalies(Subscription(topic), lakehouse)
    return load_collection(
        lakehouse.spark, lakehouse.full_name(ANOMALIES.name), sink, encoder
    )


def readings_to_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline into a new collection and return its payloads and embedding dimensions."""
    lakehouse = Lakehouse.scratch(spark)
    collection = Collection(lakehouse, COLLECTION)
    run_all_stages(
        READINGS.read(spark, data_dir),
        METRIC_CODES.read(spark, data_dir),
        FolderTopic(spark, str(create_scratch_dir(spark))),
        lakehouse,
        collection,
        get_configured_encoder(spark),
    )
    return collection.read().select(
        "payload.*", F.size("embedding").alias("dimensions")
    )
