"""The request queue applied to the card contract table, and its run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegrow.plans.request_run import run_requests
from tablegrow.sources.tables import read_table

CONTRACT_KEY = "kyk_cst_kanren_no"


def contract_requests_applied(
    spark: SparkSession, table: str, requests: str, dictionary: str, quarantine: str | None = None,
    run_name: str = "amplify",
) -> tuple[DataFrame, DataFrame]:
    """Apply the queue at ``requests`` to the contract table at ``table``; return (new rows, log).

    Contracts are copied in key order (binary, NULL last), ties by the other
    columns, whichever columns a request regenerates.
    """
    return run_requests(
        spark, table, read_table(spark, requests), read_table(spark, dictionary),
        run_name=run_name, quarantine=quarantine, order_first=CONTRACT_KEY,
    )
