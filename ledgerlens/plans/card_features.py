"""Card feature jobs: each is a function of ``(spark, tables_dir)``.

``tables_dir`` holds the raw Parquet tables ``card_txn_raw`` and
``product_segments``; ``as_of`` is the feature date (windows end there and
future rows are ignored).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import half_open_buckets, parse_metrics
from ledgerlens.operators.cube import entity_profile, feature_cube
from ledgerlens.plans import cards
from ledgerlens.plans import contracts as C
from ledgerlens.plans.cards import AS_OF


def _rows(spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback=max(C.WINDOW_DAYS)) -> DataFrame:
    raw, segments = cards.read_card_tables(spark, tables_dir)
    return cards.feature_rows(raw, segments, as_of, lookback)


def customer_feature_cube(spark: SparkSession, tables_dir: str, as_of: str | date = AS_OF,
                          *, exact: bool = True) -> DataFrame:
    """Per client: 32 metrics for each of the 4 x 6 x 8 segment/window/period cells."""
    return cards.view_cube(_rows(spark, tables_dir, as_of), C.aggregation_contract(), "cliente", as_of, exact=exact)


def approx_customer_feature_cube(spark: SparkSession, tables_dir: str, as_of: str | date = AS_OF) -> DataFrame:
    """The customer cube with bounded-memory percentiles and distinct counts.

    Percentiles come from ``percentile_approx`` (rank error at most 1/10,000
    of the cell's count) and distinct merchants from a two-phase distinct
    count, so a client with a huge share of the rows never needs its full
    value histogram or merchant set in one task. Everything else is exact.
    """
    return customer_feature_cube(spark, tables_dir, as_of, exact=False)


def customer_cube_hot_clients(spark: SparkSession, tables_dir: str, as_of: str | date = AS_OF) -> DataFrame:
    """The customer cube with each client's number and share of all rows, which tell busy clients apart.

    The widest cell of a client holds all its rows, so their number comes from the cube.
    """
    rows = _rows(spark, tables_dir, as_of)
    contract = C.aggregation_contract()
    contract["aggregations"]["cliente"]["general"]["metrics"].append({"count": ["data_transacao", "linhasCliente"]})
    cube = cards.view_cube(rows, contract, "cliente", as_of)
    of_client = F.max("linhasCliente").over(Window.partitionBy("client_id"))
    return cube.withColumn("linhasCliente", of_client).withColumn(
        "parteLinhas", F.col("linhasCliente") / rows.agg(F.count("*")).scalar())


def merchant_feature_cube(spark: SparkSession, tables_dir: str, as_of: str | date = AS_OF) -> DataFrame:
    """Per merchant: 32 metrics for each of the 4 x 6 segment/window cells."""
    return cards.view_cube(_rows(spark, tables_dir, as_of), C.aggregation_contract(), "estabelecimento", as_of)


def client_merchant_feature_cube(spark: SparkSession, tables_dir: str, as_of: str | date = AS_OF) -> DataFrame:
    """Per (client, merchant) pair: 32 metrics for each of the 4 x 6 cells."""
    return cards.view_cube(_rows(spark, tables_dir, as_of), C.aggregation_contract(),
                           "cliente_estabelecimento", as_of)


def customer_minimum_slice(spark: SparkSession, tables_dir: str, as_of: str | date = AS_OF) -> DataFrame:
    """Per client: count, sum, mean, median per segment x 7/30 days x night/weekend/all."""
    rows = _rows(spark, tables_dir, as_of, lookback=30)
    dims = cards.customer_dimensions(as_of, periods=["noturno", "finalSemana", "geral"], windows=[7, 30])
    metrics = parse_metrics([
        {"count": ["valor", "countValor"]},
        {"soma": ["valor", "somaValor"]},
        {"media": ["valor", "mediaValor"]},
        {"mediana": ["valor", "medianaValor"]},
    ])
    return feature_cube(rows, ["client_id"], dims, metrics)


def client_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: the 32 card metrics over all eligible rows, whatever their date."""
    rows = _rows(spark, tables_dir, as_of=None, lookback=None)
    return entity_profile(rows, ["client_id"], parse_metrics(C.card_metrics()))


def customer_amount_buckets_half_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: amount histogram where each non-negative amount counts once."""
    raw, segments = cards.read_card_tables(spark, tables_dir)
    rows = cards.eligible_rows(raw, segments)
    return rows.groupBy("client_id").agg(*half_open_buckets("valor", C.AMOUNT_EDGES))


def approx_distinct_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: number of distinct merchants, with bounded memory per task.

    A HyperLogLog sketch cannot promise a 5% error on small counts (one
    register collision among 16 merchants is already 6%), so the count is
    taken in two phases instead: distinct (client, merchant) pairs, spread
    over reducers by both ids, then a count per client. No task holds a
    client's whole merchant set and the result is exact.
    """
    raw, segments = cards.read_card_tables(spark, tables_dir)
    rows = cards.eligible_rows(raw, segments)
    clients = rows.select("client_id").distinct()
    pairs = rows.where(F.col("estabelecimento").isNotNull()).select("client_id", "estabelecimento").distinct()
    counts = pairs.groupBy("client_id").agg(F.count(F.lit(1)).alias("merchants_estimate"))
    return clients.join(counts, "client_id", "left").select(
        "client_id", F.coalesce("merchants_estimate", F.lit(0)).cast("bigint").alias("merchants_estimate"))


def approx_client_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client with amounts: exact count and approximate p50, p90, p99."""
    raw, segments = cards.read_card_tables(spark, tables_dir)
    rows = cards.eligible_rows(raw, segments).where(F.col("valor").isNotNull())
    q = F.percentile_approx("valor", [0.5, 0.9, 0.99], 10_000)
    out = rows.groupBy("client_id").agg(F.count("valor").alias("n"), q.alias("q"))
    return out.select(
        "client_id", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
