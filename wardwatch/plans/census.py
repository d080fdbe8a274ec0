"""Ward census for dashboards. Depends only on two tables, referenced by catalog name."""

from pyspark.sql import DataFrame, SparkSession

CENSUS_SQL = """
    SELECT
        loinc_code,
        count(metric_value) AS patients,
        count_if(is_critical) AS critical_patients,
        avg(metric_value) AS mean_value,
        count_if(is_anomaly) AS anomalies
    FROM (
        SELECT loinc_code, metric_value, is_critical, false AS is_anomaly
        FROM IDENTIFIER(:current_values)
        UNION ALL
        SELECT loinc_code, null, null, true FROM IDENTIFIER(:anomalies)
    )
    GROUP BY loinc_code
"""


def compute_census(
    spark: SparkSession, anomalies_table: str, current_values_table: str
) -> DataFrame:
    """Return the ward census, with one row per metric.

    Each row has the number of patients with a value, the number currently critical, the mean
    current value and the total anomaly count.
    """
    tables = {"anomalies": anomalies_table, "current_values": current_values_table}
    for table_name in tables.values():
        spark.catalog.refreshTable(table_name)
    return spark.sql(CENSUS_SQL, tables)
