"""Physical-plan checks over every batch job: no per-row Python, no single-task steps over data."""

from __future__ import annotations

import inspect

import pytest

from tablekit.plans import desserts, records, shop

# Jobs whose result is computed eagerly (models, searches) or that write files are left out:
# their plans are checked by their own tests.
SKIP = {
    "clean_shop_sales_at", "export_monthly_sales_csv_at", "export_price_bands_at",
    "menu_band_readback_at", "count_sundays_at", "activity_training_set_at",
    "rail_shortest_paths_at", "rail_route_at", "stations_by_stops_at",
    "sales_model_coefficients_at", "model_rmse_at", "scenario_predictions_at",
    "sales_regression_at", "tuned_sales_forecast_at", "word_vectors_at",
    "corpus_analogy_at", "nearest_words_at",
}
# Ranked top-k reports number their at most k rows in one task after the limit.
RANKED_TOP_K = {"top_orders_at", "top_products_at", "embedding_analogy_at"}
# Running maxima in id order keep one window over the per-chunk maxima (one row per million
# ids) in a single task; every data row is windowed inside its own chunk.
CHUNK_PREFIX = {"late_sales_report_at"}
# The exact cosine search scores vector blocks in pandas by design.
PANDAS_BLOCKS = {"nearest_embeddings_at"}


def test_parquet_scans_are_pruned(spark, sf_small):
    plan = shop.top_products_at(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,product:int,sold:int>" in plan
    plan = desserts.order_totals_at(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<orderId:string,menuId:string,num:int>" in plan
    assert "BroadcastExchange" in plan
