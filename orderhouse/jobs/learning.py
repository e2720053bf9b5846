"""Jobs for category imputation and revenue forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.jobs.common import load, store_for
from orderhouse.plans import learning
from orderhouse.sources import TableStore


def impute_product_category(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write predicted categories beside the stored ones, and the held-out accuracy of the
    method (``product_category_quality``)."""
    store = store_for(spark, store, "impute_product_category")
    (products,) = load(spark, root, "products")
    store.write("product_category_quality", learning.held_out_accuracy(products))
    return store.write("product_category_predictions", learning.impute_product_category(products))


def forecast_monthly_revenue(spark: SparkSession, root: str, store: TableStore | None = None,
                             horizon: int = 3) -> DataFrame:
    """Write the forecast and its backtest (``revenue_forecast_backtest``)."""
    store = store_for(spark, store, "forecast_monthly_revenue")
    products, orders = load(spark, root, "products", "shop_orders")
    store.write("revenue_forecast_backtest", learning.forecast_backtest(products, orders, horizon))
    return store.write("revenue_forecast", learning.forecast_monthly_revenue(products, orders, horizon))
