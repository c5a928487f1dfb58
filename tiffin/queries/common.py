"""Shared helpers for the predefined queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from tiffin.model.policy import STANDARD, Policy
from tiffin.plans.warehouse import Warehouse
from tiffin.storage.scratch import new_scratch_path

# Default cutoff timestamp for initial loads, the accounting close and training data.
CUTOFF = datetime(2023, 3, 1)


def create_scratch_warehouse(
    spark: SparkSession, policy: Policy = STANDARD
) -> Warehouse:
    """Create an empty warehouse on shared scratch storage."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), policy=policy)
