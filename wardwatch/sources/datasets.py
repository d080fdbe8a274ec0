"""Input datasets, each stored as `<name>.parquet` in a single data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardwatch.functions.narrative import PAYLOAD_TYPE


@dataclass(frozen=True)
class Dataset:
    """A named input dataset with an explicit schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


MESSAGES = Dataset(
    "observation_messages",
    "log_offset bigint, partition_no bigint, logged_at timestamp, patient_key string,"
    " raw_value binary",
)
READINGS = Dataset(
    "monitor_readings",
    "reading_id bigint, patient_key string, taken_at timestamp, heart_rate int, spo2 int",
)
STORED_ANOMALIES = Dataset(
    "stored_anomalies",
    "observation_id string, loinc_code string, metric_value int, event_time timestamp",
)
POINTS = Dataset(
    "anomaly_points",
    f"point_id bigint, embedding array<float>, payload {PAYLOAD_TYPE}",
)
POINT_WRITES = Dataset(
    "point_upserts",
    f"upsert_no bigint, point_id bigint, embedding array<float>, payload {PAYLOAD_TYPE}",
)
SEARCH_REQUESTS = Dataset(
    "search_requests",
    "request_id bigint, question string, embedding array<float>, anomaly_type string,"
    " min_value int, max_value int, from_time timestamp, to_time timestamp",
)
METRIC_CODES = Dataset(
    "metric_codes",
    "loinc_code string, id_prefix string, display_name string, unit_name string,"
    " unit_code string, normal_low int, normal_high int, critical_low int, critical_high int,"
    " code_system string, unit_system string",
)
