"""Catalog jobs over a folder of tables: each takes (spark, tables_dir).

The parameters are the everyday defaults of the stock screens: the listing
term, the first page of search, and so on.  Callers wanting other values use
the operators in ``ledgerlens.operators`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import catalog, duplicates, search
from ledgerlens.sources.tables import load_tables, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def product_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is each product's stock worth, and which are running out?"""
    return catalog.product_summary(_t(spark, tables_dir, "products"),
                                   _t(spark, tables_dir, "categories"))


def stock_gauge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.stock_gauge(_t(spark, tables_dir, "products"))


def filter_products_by_text_job(spark: SparkSession, tables_dir: str, term: str = "widget") -> DataFrame:
    return catalog.filter_products_by_text(_t(spark, tables_dir, "products"), term)


def filter_products_by_category_job(spark: SparkSession, tables_dir: str,
                                    category_id: int = 1) -> DataFrame:
    return catalog.filter_products_by_category(_t(spark, tables_dir, "products"), category_id)


def low_stock_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.low_stock_alerts(_t(spark, tables_dir, "products"),
                                    _t(spark, tables_dir, "categories"))


def list_products_job(spark: SparkSession, tables_dir: str, term: str | None = "cabo",
                      category_id: int | None = None, low_only: bool = False) -> DataFrame:
    return catalog.list_products(_t(spark, tables_dir, "products"),
                                 _t(spark, tables_dir, "categories"), term, category_id, low_only)


def category_stock_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_stock_value(_t(spark, tables_dir, "products"),
                                        _t(spark, tables_dir, "categories"))


def list_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.list_categories(_t(spark, tables_dir, "categories"))


def search_products_job(spark: SparkSession, tables_dir: str, term: str | None = " cabo usb ",
                        limit: int = 20, offset: int = 0) -> DataFrame:
    return search.search_products(_t(spark, tables_dir, "products"),
                                  _t(spark, tables_dir, "categories"), term, limit, offset)


def browse_products_job(spark: SparkSession, tables_dir: str, limit: int = 20,
                        offset: int = 0) -> DataFrame:
    return search.browse_products(_t(spark, tables_dir, "products"),
                                  _t(spark, tables_dir, "categories"), limit, offset)


def category_prefixes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_prefixes(_t(spark, tables_dir, "categories"))


def next_product_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.next_product_codes(_t(spark, tables_dir, "categories"),
                                      _t(spark, tables_dir, "products"),
                                      _t(spark, tables_dir, "product_requests"))


def product_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_report(_t(spark, tables_dir, "products"),
                                  _t(spark, tables_dir, "categories"))


def load_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_tables(spark, tables_dir)


def reorder_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.reorder_suggestions(_t(spark, tables_dir, "products"))


def duplicate_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_products(_t(spark, tables_dir, "products"))
