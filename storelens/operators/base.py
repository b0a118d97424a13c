"""Tenant scoping, filters and dimension resolution: the base of every analysis.

* :func:`active_datasets` - a tenant's registered, not-deleted uploads.
* :func:`resolved_users` / :func:`resolved_products` - one current row per key
  among re-uploads (active uploads first, then newest, then largest id, then
  the greatest row), so that a re-uploaded customer never multiplies revenue.
* :func:`filtered_order_lines` - a tenant's active order lines under the
  optional date, customer, category, payment and amount filters.
* :func:`order_details` - those lines joined to both dimensions.

Every function takes the tenant as a literal predicate, which Catalyst pushes
into the Parquet scan, and joins dimensions with ``left_semi`` or equi-joins on
``(business_id, key)`` so no id list ever passes through the driver.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import is_active
from storelens.sources.store import Store

USER_ATTRS = ["name", "city", "state", "country", "age", "gender", "email"]
PRODUCT_ATTRS = ["product_name", "category", "price", "brand", "discount", "stock", "cost_price"]


@dataclass(frozen=True)
class Filters:
    """A tenant plus the optional filters every analysis accepts.

    Dates apply only when both ends are given. Text compares exactly. A bound
    of 0 is a real bound.
    """

    business_id: int = 1
    start_date: _dt.date | str | None = None
    end_date: _dt.date | str | None = None
    country: str | None = None
    gender: str | None = None
    category: str | None = None
    payment_method: str | None = None
    min_amount: Decimal | float | int | None = None
    max_amount: Decimal | float | int | None = None

    def tenant_only(self) -> "Filters":
        return Filters(business_id=self.business_id)

    def with_(self, **changes) -> "Filters":
        return replace(self, **changes)


def _date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def active_datasets(store: Store, business_id: int | None) -> DataFrame:
    """Registered uploads whose deleted flag is not true: ``(business_id, dataset_id)``.

    ``business_id=None`` returns every tenant's active uploads.
    """
    ds = store.datasets
    if business_id is not None:
        ds = ds.where(F.col("business_id") == F.lit(business_id))
    # Registry ids are unique, and a semi join needs no de-duplication anyway.
    return ds.where(is_active(F.col("is_deleted"))).select(
        "business_id", F.col("id").alias("dataset_id"))


def active_lines(store: Store, business_id: int | None) -> DataFrame:
    """Order lines of a tenant (or every tenant) in active uploads; repeats kept."""
    lines = store.order_lines
    if business_id is not None:
        lines = lines.where(F.col("business_id") == F.lit(business_id))
    return lines.join(active_datasets(store, business_id),
                      on=["business_id", "dataset_id"], how="left_semi")


def _registered(store: Store, business_id: int | None) -> DataFrame:
    ds = store.datasets
    if business_id is not None:
        ds = ds.where(F.col("business_id") == F.lit(business_id))
    return ds.select("business_id", F.col("id").alias("dataset_id"),
                     is_active(F.col("is_deleted")).alias("_active"),
                     F.col("created_at").alias("_created"))


def _resolve(rows: DataFrame, registry: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Pick one row per (business_id, key) by the registry order, then greatest row.

    A struct ``max`` compares field by field with nulls lowest. It is a plain
    hash aggregate with a map-side partial step, so a key repeated in many
    uploads never needs a sort or a single-task window.
    """
    cand = rows.join(registry, on=["business_id", "dataset_id"], how="inner")
    best = cand.groupBy("business_id", key).agg(
        F.max(F.struct(F.col("_active"), F.col("_created"), F.col("dataset_id"),
                       *[F.col(a) for a in attrs])).alias("_best"))
    return best.select("business_id", key, F.col("_best.dataset_id").alias("dataset_id"),
                       *[F.col(f"_best.{a}").alias(a) for a in attrs])


def resolved_users(store: Store, business_id: int | None = 1) -> DataFrame:
    """One current customer row per (business_id, user_id)."""
    users = store.users
    if business_id is not None:
        users = users.where(F.col("business_id") == F.lit(business_id))
    return _resolve(users, _registered(store, business_id), "user_id", USER_ATTRS)


def resolved_products(store: Store, business_id: int | None = 1) -> DataFrame:
    """One current catalogue row per (business_id, product_id)."""
    products = store.products
    if business_id is not None:
        products = products.where(F.col("business_id") == F.lit(business_id))
    return _resolve(products, _registered(store, business_id), "product_id", PRODUCT_ATTRS)


def filtered_order_lines(store: Store, filters: Filters = Filters()) -> DataFrame:
    """A tenant's active order lines that meet every given filter."""
    b = filters.business_id
    lines = active_lines(store, b)
    if filters.start_date is not None and filters.end_date is not None:
        lines = lines.where(F.col("order_date").between(
            F.lit(_date(filters.start_date)), F.lit(_date(filters.end_date))))
    if filters.payment_method is not None:
        lines = lines.where(F.col("payment_method") == F.lit(filters.payment_method))
    if filters.min_amount is not None:
        lines = lines.where(F.col("total_amount") >= F.lit(Decimal(str(filters.min_amount))))
    if filters.max_amount is not None:
        lines = lines.where(F.col("total_amount") <= F.lit(Decimal(str(filters.max_amount))))
    if filters.country is not None or filters.gender is not None:
        users = resolved_users(store, b)
        if filters.country is not None:
            users = users.where(F.col("country") == F.lit(filters.country))
        if filters.gender is not None:
            users = users.where(F.col("gender") == F.lit(filters.gender))
        lines = lines.join(users.select("business_id", "user_id"),
                           on=["business_id", "user_id"], how="left_semi")
    if filters.category is not None:
        products = resolved_products(store, b).where(F.col("category") == F.lit(filters.category))
        lines = lines.join(products.select("business_id", "product_id"),
                           on=["business_id", "product_id"], how="left_semi")
    return lines.select("order_id", "business_id", "dataset_id", "user_id", "product_id",
                        "quantity", "order_date", "total_amount", "payment_method",
                        "order_status")


def lines_with_dims(store: Store, filters: Filters) -> DataFrame:
    """Filtered lines inner-joined to their resolved customer and product.

    Columns keep their stored names plus the customer's ``name, country,
    gender, age, email`` and the product's ``product_name, category``.
    """
    b = filters.business_id
    lines = filtered_order_lines(store, filters)
    users = resolved_users(store, b).select("business_id", "user_id", "name", "country",
                                            "gender", "age", "email")
    products = resolved_products(store, b).select("business_id", "product_id",
                                                  "product_name", "category")
    return (lines.join(users, ["business_id", "user_id"], "inner")
            .join(products, ["business_id", "product_id"], "inner"))


def order_details(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Filtered lines with customer and product, newest first, under display names.

    Lines of one day go by customer and product, so that a busy day can be sorted by several tasks.
    """
    d = lines_with_dims(store, filters)
    return d.select(
        "user_id", "product_id",
        F.col("order_date").alias("Date"), F.col("quantity").alias("Quantity"),
        F.col("total_amount").alias("Total_Revenue"),
        F.col("payment_method").alias("Payment_Method"),
        F.col("name").alias("Customer"), F.col("country").alias("Country"),
        F.col("gender").alias("Gender"), F.col("age").alias("Age"),
        F.col("product_name").alias("Product"), F.col("category").alias("Category"),
    ).orderBy(F.col("Date").desc(), "user_id", "product_id")


# Reference SQL (DuckDB dialect) for the tenant-1 base tables, used by tests to
# check the DataFrame plans. Each statement is a complete query over the stored
# tables registered as views under their own names.

ACTIVE_LINES_CTE = """
active_ds AS (
  SELECT business_id, id AS dataset_id FROM datasets
  WHERE business_id = 1 AND coalesce(is_deleted, false) = false
),
fl AS (
  SELECT o.* FROM order_lines o
  WHERE o.business_id = 1
    AND EXISTS (SELECT 1 FROM active_ds a
                WHERE a.business_id = o.business_id AND a.dataset_id = o.dataset_id)
)"""

RESOLVED_USERS_CTE = """
ru AS (
  SELECT business_id, user_id, dataset_id, name, city, state, country, age, gender, email FROM (
    SELECT u.*, row_number() OVER (
      PARTITION BY u.business_id, u.user_id
      ORDER BY coalesce(d.is_deleted, false) ASC, d.created_at DESC, u.dataset_id DESC,
               u.name DESC NULLS LAST, u.city DESC NULLS LAST, u.state DESC NULLS LAST,
               u.country DESC NULLS LAST, u.age DESC NULLS LAST, u.gender DESC NULLS LAST,
               u.email DESC NULLS LAST) AS rn
    FROM users u JOIN datasets d ON d.id = u.dataset_id AND d.business_id = u.business_id
    WHERE u.business_id = 1)
  WHERE rn = 1
)"""

RESOLVED_PRODUCTS_CTE = """
rp AS (
  SELECT business_id, product_id, dataset_id, product_name, category, price, brand, discount,
         stock, cost_price FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY p.business_id, p.product_id
      ORDER BY coalesce(d.is_deleted, false) ASC, d.created_at DESC, p.dataset_id DESC,
               p.product_name DESC NULLS LAST, p.category DESC NULLS LAST,
               p.price DESC NULLS LAST, p.brand DESC NULLS LAST, p.discount DESC NULLS LAST,
               p.stock DESC NULLS LAST, p.cost_price DESC NULLS LAST) AS rn
    FROM products p JOIN datasets d ON d.id = p.dataset_id AND d.business_id = p.business_id
    WHERE p.business_id = 1)
  WHERE rn = 1
)"""

BASE_CTES = "WITH" + ACTIVE_LINES_CTE + "," + RESOLVED_USERS_CTE + "," + RESOLVED_PRODUCTS_CTE

FILTERED_ORDER_LINES_SQL = BASE_CTES + """
SELECT order_id, business_id, dataset_id, user_id, product_id, quantity, order_date,
       total_amount, payment_method, order_status
FROM fl"""

RESOLVED_USERS_SQL = "WITH" + RESOLVED_USERS_CTE + "\nSELECT * FROM ru"

RESOLVED_PRODUCTS_SQL = "WITH" + RESOLVED_PRODUCTS_CTE + "\nSELECT * FROM rp"

ORDER_DETAILS_SQL = BASE_CTES + """
SELECT fl.user_id, fl.product_id, fl.order_date AS "Date", fl.quantity AS "Quantity",
       fl.total_amount AS "Total_Revenue", fl.payment_method AS "Payment_Method",
       ru.name AS "Customer", ru.country AS "Country", ru.gender AS "Gender", ru.age AS "Age",
       rp.product_name AS "Product", rp.category AS "Category"
FROM fl JOIN ru USING (business_id, user_id) JOIN rp USING (business_id, product_id)
ORDER BY "Date" DESC"""
