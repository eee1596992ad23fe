"""Model output jobs: pivot long model metrics and nest them per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.reshape import json_text, pivot_first_non_null
from ledgerlens.sources.tables import read_table

# Models, windows and metrics of the model output table.
MODELS = ["score_golpe", "score_mula"]
WINDOWS = ["ultimos3Dias", "ultimos9Dias", "ultimos12Dias"]
METRICS = ["quantidadeDocumentosDistintos", "somaDocumentosDistintos"]

KEYS = ["nome_visao", "valor_visao", "data_processamento"]


def model_metrics_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per view, entity and date; a ``<model>_<window>_<metric>`` column per cell.

    The pivot values are listed, so all 12 columns exist whatever the data
    holds and no job runs to discover them.
    """
    long = read_table(spark, tables_dir, "model_metrics_long")
    values = [[m, w] for m in MODELS for w in WINDOWS]
    return pivot_first_non_null(long, KEYS, ["nome_modelo", "janela"], METRICS, values)


def model_metrics_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivoted metrics nested as ``{model: {window: {metric}}}`` JSON, 0 where missing."""
    wide = model_metrics_pivot(spark, tables_dir)
    nested = F.struct(*[
        F.struct(*[
            F.struct(*[
                F.coalesce(F.col(f"{m}_{w}_{x}"), F.lit(0).cast("bigint")).alias(x) for x in METRICS
            ]).alias(w) for w in WINDOWS
        ]).alias(m) for m in MODELS
    ])
    return wide.select(
        F.concat_ws("#", "nome_visao", "valor_visao").alias("cod_chav_patc"),
        "data_processamento",
        json_text(nested).alias("metricas"),
    )
