"""Spark connector packages for Kafka, Iceberg and S3, with a classpath check at job startup."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Connector:
    """A connector's JVM class and its Maven coordinates with version placeholders."""

    main_class: str
    package: str

    def coordinates(self, spark: SparkSession) -> str:
        """Return the Maven coordinates for the session's Spark and Hadoop versions."""
        return self.package.format(
            spark=spark.version,
            spark_series=".".join(spark.version.split(".")[:2]),
            hadoop=spark._jvm.org.apache.hadoop.util.VersionInfo.getVersion(),
        )

    def is_present(self, spark: SparkSession) -> bool:
        try:
            spark._jvm.Class.forName(
                self.main_class,
                False,
                spark._jvm.Thread.currentThread().getContextClassLoader(),
            )
        except Py4JJavaError:
            return False
        return True


KAFKA = Connector(
    "org.apache.spark.sql.kafka010.KafkaSourceProvider",
    "org.apache.spark:spark-sql-kafka-0-10_2.13:{spark}",
)
ICEBERG = Connector(
    "org.apache.iceberg.spark.SparkCatalog",
    "org.apache.iceberg:iceberg-spark-runtime-{spark_series}_2.13:latest.release",
)
S3 = Connector(
    "org.apache.hadoop.fs.s3a.S3AFileSystem", "org.apache.hadoop:hadoop-aws:{hadoop}"
)


def connectors_for_paths(*paths: str) -> list[Connector]:
    """Return the connectors required to access `paths`."""
    return [S3] if any(urlsplit(str(path)).scheme == "s3a" for path in paths) else []


def require_connectors(spark: SparkSession, connectors: Iterable[Connector]) -> None:
    """Log the required `connectors` and raise if any are missing from the classpath."""
    missing = []
    for connector in dict.fromkeys(connectors):
        log.info("These settings need %s.", connector.coordinates(spark))
        if not connector.is_present(spark):
            missing.append(connector.coordinates(spark))
    if missing:
        raise RuntimeError(
            f"connectors are missing; set spark.jars.packages={','.join(missing)}"
        )
