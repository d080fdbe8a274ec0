"""Migrate a collection and its saved searches to a new encoder without downtime."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators.encoders import Encoder, get_configured_encoder, embed
from wardwatch.plans.vectorize import COLLECTION, with_embeddings
from wardwatch.sources.collection import (
    Collection,
    collection_spec,
    set_collection_alias,
)
from wardwatch.sources.datasets import POINTS, SEARCH_REQUESTS
from wardwatch.sources.lakehouse import Lakehouse
from wardwatch.sources.tables import TableSpec

_REJECT_TYPES = (
    "kind string, item_id string, source_text string, reason string, item string"
)


def _has_text(column: str) -> Column:
    return F.coalesce(F.trim(column) != "", F.lit(False))


def _select_items(
    df: DataFrame, kind: str, id_col: str, text_col: str, *extra_cols: Column | str
) -> DataFrame:
    key_cols = F.lit(kind).alias("kind"), F.col(id_col).cast("string").alias("item_id")
    return df.select(*key_cols, F.col(text_col).alias("source_text"), *extra_cols)


def _reject_missing_text(
    df: DataFrame, kind: str, id_col: str, text_col: str
) -> DataFrame:
    """Return rows without text as rejects, serializing all but the old embedding to JSON."""
    item_json = F.to_json(F.struct(df.drop("embedding").columns)).alias("item")
    reason = F.lit("no_text").alias("reason")
    return _select_items(
        df.filter(~_has_text(text_col)), kind, id_col, text_col, reason, item_json
    )


def reembed(
    name: str,
    points: DataFrame,
    searches: DataFrame,
    lakehouse: Lakehouse,
    encoder: Encoder,
) -> DataFrame:
    """Re-embed the `points` and saved `searches` of collection `name`, and return each result.

    Rows are written, otherwise unchanged, to a new collection that records `encoder` and to its
    `_searches` table. Rows without text go to a `_rejects` table. `name` is aliased to the new
    collection only after all three writes complete. A rerun writes only what is missing.
    """
    target_name = f"{name}_{hashlib.sha256(encoder.name.encode()).hexdigest()[:8]}"
    id_type = dict(points.dtypes)["point_id"]
    collection = Collection(lakehouse, collection_spec(target_name, id_type))
    searches_table = lakehouse.table(
        TableSpec(f"{target_name}_searches", SEARCH_REQUESTS.schema)
    )
    rejects_table = lakehouse.table(TableSpec(f"{target_name}_rejects", _REJECT_TYPES))
    point_args = ("point", "point_id", "payload.context")
    request_args = ("request", "request_id", "question")

    embedded = with_embeddings(
        points.filter(_has_text("payload.context")), encoder, points.count()
    )
    collection.upsert(embedded, encoder.name, "move")
    valid_searches = searches.filter(_has_text("question"))
    searches_table.append(
        valid_searches.withColumn("embedding", embed("question", encoder)), "move"
    )
    rejects_table.append(
        _reject_missing_text(points, *point_args).union(
            _reject_missing_text(searches, *request_args)
        ),
        "move",
    )
    set_collection_alias(lakehouse, name, target_name)

    result_cols = F.lit("embedded").alias("status"), "embedding"
    return (
        _select_items(collection.read_for(encoder.name), *point_args, *result_cols)
        .union(_select_items(searches_table.read(), *request_args, *result_cols))
        .union(
            rejects_table.read().select(
                "kind", "item_id", "source_text", "reason", F.lit(None)
            )
        )
        .withColumn("item_id", F.col("item_id").cast(id_type))
        .withColumn("encoder_name", F.lit(encoder.name))
    )


def reembed_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed points and saved searches with the configured encoder; reject those without text."""
    points = POINTS.read(spark, data_dir)
    searches = SEARCH_REQUESTS.read(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    return reembed(
        COLLECTION.name, points, searches, lakehouse, get_configured_encoder(spark)
    )
