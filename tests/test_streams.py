"""Streaming jobs equal their batch counterparts on a few delivery days."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from ledgerlens.sources.synth import synth_card_transactions, synth_transfers
from tests.oracle import rows


@pytest.fixture(scope="module")
def few_days(spark, sf01, tmp_path_factory):
    """The sample tables cut to a handful of load / processing days."""
    out = str(tmp_path_factory.mktemp("few_days"))
    card = spark.read.parquet(f"{sf01}/card_txn_raw.parquet").where(F.col("data_carga") < "2023-06-08")
    card.write.parquet(f"{out}/card_txn_raw.parquet")
    pix = spark.read.parquet(f"{sf01}/pix_transfers_raw.parquet")
    pix.where((F.col("anomesdia") < "20230607") | (F.col("anomesdia") >= "20240629")) \
        .write.parquet(f"{out}/pix_transfers_raw.parquet")
    for t in ("product_segments", "payer_payee_state", "ticker_updates"):
        shutil.copytree(f"{sf01}/{t}.parquet", f"{out}/{t}.parquet") if os.path.isdir(f"{sf01}/{t}.parquet") \
            else shutil.copy(f"{sf01}/{t}.parquet", f"{out}/{t}.parquet")
    return out


def _multiset(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_synthetic_tables_ignore_partitioning(spark, few_days):
    a = synth_card_transactions(spark, few_days, n=300)
    assert _multiset(a.repartition(5)) == _multiset(a.coalesce(1))
    b = synth_transfers(spark, few_days, n=300)
    assert _multiset(b.repartition(3)) == _multiset(b)
    assert b.where(F.reverse("NUMERO_CPF_CNPJ_ORIGEM") != F.col("NUMERO_CPF_CNPJ_DESTINO")).count() == 0
    assert rows(a.agg(F.count("*").alias("n")))[0]["n"] == 300
