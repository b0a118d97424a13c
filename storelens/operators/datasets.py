"""Upload registry: soft deletes, history, preview, load status and key audit.

Soft deletes never rewrite stored rows. :func:`dataset_state` derives each
upload's current flag from the registry and the delete/restore requests, and
:func:`record_dataset_state` appends that state as versioned flags, of which a
:class:`~storelens.sources.store.Store` opened later applies the newest, so
that every analysis sees the change.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import money_sum
from storelens.functions.lineage import cut
from storelens.operators.base import active_lines
from storelens.sources.store import Store

ACTIONS = {"delete": True, "restore": False}
DEFAULT_AS_OF = _dt.datetime(2025, 6, 1, 0, 0, 0)
PREVIEW_ROWS = 10
#: Quotes are doubled, outer spaces stay, and empty text is quoted to tell it from null.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Any null mark but the empty text, or quoted empty text would read as null too.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": True, "nullValue": "\0"}
QUEUE_STATES = ["queued", "processing"]


def dataset_state(store: Store) -> DataFrame:
    """Each upload's current deleted flag after applying soft-delete and restore requests."""
    ds = store.datasets.select("id", "business_id", "is_deleted")
    acts = store.dataset_actions.withColumn("_verb", F.lower(F.trim("action"))) \
        .where(F.col("_verb").isin(*ACTIONS))
    # A replayed request (same action_id) counts once.
    acts = acts.groupBy("action_id").agg(F.min(F.struct("requested_at", "dataset_id", "business_id",
                                                         "_verb")).alias("_a")) \
        .select("action_id", "_a.*")
    applied = acts.join(ds.select(F.col("id").alias("dataset_id"), "business_id"),
                        ["dataset_id", "business_id"], "inner")
    last = applied.groupBy("dataset_id").agg(
        F.count_distinct("action_id").alias("applied_actions"),
        F.max(F.struct("requested_at", "action_id", "_verb")).alias("_last"))
    j = ds.join(last, ds["id"] == last["dataset_id"], "left")
    flag = F.when(F.col("_last").isNotNull(), F.col("_last._verb") == "delete") \
        .otherwise(F.coalesce(F.col("is_deleted"), F.lit(False)))
    return j.select("id", "business_id", flag.alias("is_deleted"),
                    F.coalesce("applied_actions", F.lit(0)).cast("long").alias("applied_actions"),
                    F.col("_last.requested_at").alias("last_action_at")).orderBy("id")


def record_dataset_state(store: Store, flags_dir: str | None = None) -> DataFrame:
    """Append the current deleted flags as a new version, by default to the store's own ``dataset_flags``."""
    state = cut(dataset_state(store))
    (state.select("id", "is_deleted", F.current_timestamp().alias("version"))
     .write.mode("append").parquet(flags_dir or f"{store.root}/dataset_flags"))
    return state


def _age_label(seconds: F.Column) -> F.Column:
    days = F.floor(seconds / 86400)
    hours = F.floor(seconds / 3600)
    mins = F.floor(seconds / 60)
    return (F.when(days >= 1, F.when(days == 1, F.lit("1 day ago"))
                   .otherwise(F.format_string("%d days ago", days.cast("long"))))
            .when(hours >= 1, F.when(hours == 1, F.lit("1 hour ago"))
                  .otherwise(F.format_string("%d hours ago", hours.cast("long"))))
            .when(mins >= 1, F.format_string("%d mins ago", mins.cast("long")))
            .otherwise(F.lit("just now")))


def dataset_history(store: Store, business_id: int = 1,
                    as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A tenant's uploads, deleted ones included, newest first, with row counts and age."""
    b = F.lit(business_id)
    ds = store.datasets.where(F.col("business_id") == b)
    counts = None
    for name, col in (("users", "u_count"), ("products", "p_count"), ("order_lines", "o_count")):
        c = (store.table(name).where(F.col("business_id") == b)
             .groupBy("dataset_id").agg(F.count(F.lit(1)).alias(col)))
        counts = c if counts is None else counts.join(c, "dataset_id", "full")
    seconds = F.expr("timestampdiff(SECOND, created_at, _as_of)")
    return (ds.join(counts, ds["id"] == counts["dataset_id"], "left")
            .withColumn("_as_of", F.lit(as_of).cast("timestamp_ntz"))
            .select("id", "dataset_name", "status", "is_deleted", "created_at",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("u_count", "p_count", "o_count")],
                    _age_label(seconds).alias("time_str"))
            .orderBy(F.col("created_at").desc(), F.col("id").desc()))


_PREVIEW_COLS = [
    ("order_id", "string"), ("user_id", "string"), ("product_id", "string"), ("quantity", "int"),
    ("order_date", "date"), ("total_amount", "decimal(18,4)"), ("payment_method", "string"),
    ("order_status", "string"), ("name", "string"), ("age", "int"), ("city", "string"),
    ("country", "string"), ("gender", "string"), ("product_name", "string"), ("category", "string"),
    ("price", "decimal(18,4)"), ("brand", "string")]
_PREVIEW_OF = {
    "order_lines": ["order_id", "user_id", "product_id", "quantity", "order_date", "total_amount",
                    "payment_method", "order_status"],
    "users": ["name", "age", "city", "country", "gender"],
    "products": ["product_name", "category", "price", "brand"],
}


def dataset_preview(store: Store, business_id: int = 1, dataset_id: int | None = None,
                    rows: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``rows`` stored rows per table of one registered upload of a tenant.

    Without ``dataset_id`` the tenant's newest upload is previewed.
    """
    ds = store.datasets.where(F.col("business_id") == F.lit(business_id))
    if dataset_id is None:
        chosen = ds.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(1).select("id")
    else:
        chosen = ds.where(F.col("id") == F.lit(dataset_id)).select("id")
    target = chosen.select(F.max("id")).scalar()
    parts = []
    for table, cols in _PREVIEW_OF.items():
        t = (store.table(table).where((F.col("business_id") == F.lit(business_id))
                                      & (F.col("dataset_id") == target))
             .limit(rows))
        parts.append(t.select(F.lit(table).alias("table_name"),
                              *[(F.col(c) if c in cols else F.lit(None)).cast(dt).alias(c)
                                for c, dt in _PREVIEW_COLS]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_status(store: Store, business_id: int = 1) -> DataFrame:
    """Load counters with nulls as 0, queue position and percent done per upload."""
    ds = store.datasets.where(F.col("business_id") == F.lit(business_id))
    total = F.coalesce("total_rows", F.lit(0)).cast("long")
    ins = F.coalesce("inserted_rows", F.lit(0)).cast("long")
    fail = F.coalesce("failed_rows", F.lit(0)).cast("long")
    # The registry holds a few uploads per tenant, so this window is small.
    ahead = Window.partitionBy("business_id").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    waiting = F.sum(F.col("status").isin(*QUEUE_STATES).cast("long")).over(ahead)
    return (ds.select("id", "business_id", "status", total.alias("total_rows"), ins.alias("inserted"),
                      fail.alias("failed"),
                      F.coalesce("processing_time", F.lit(0.0)).alias("processing_time_seconds"))
            .withColumn("queue_position", F.when(F.col("status") == "queued",
                                                 F.lit(1) + F.coalesce(waiting, F.lit(0)))
                        .otherwise(F.lit(0)).cast("long"))
            .withColumn("progress_percentage",
                        F.when(F.col("total_rows") > 0,
                               F.round(F.lit(100.0) * (F.col("inserted") + F.col("failed"))
                                       / F.col("total_rows"), 2)).otherwise(F.lit(0.0)))
            .drop("business_id").orderBy("id"))


ERROR_REPORT_HEADINGS = {"table_name": "Table", "line_no": "Line", "error_message": "Error Message",
                         "raw_data": "Raw Data"}


def error_report(store: Store, business_id: int = 1, dataset_id: int | None = None) -> DataFrame:
    """One upload's rejected lines under display headings (the tenant's newest upload by default)."""
    errors = store.table("upload_errors").where(F.col("business_id") == F.lit(business_id))
    if dataset_id is None:
        target = errors.select(F.max("dataset_id")).scalar()
    else:
        target = F.lit(dataset_id)
    return (errors.where(F.col("dataset_id") == target)
            .orderBy("table_name", "line_no")
            .select(*[F.col(c).alias(h) for c, h in ERROR_REPORT_HEADINGS.items()]))


def write_error_report(report: DataFrame, out_dir: str) -> DataFrame:
    """Write the report as one headed CSV file and return the written rows."""
    report.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(out_dir)
    return report.sparkSession.read.schema(report.schema).options(**CSV_READ_OPTIONS).csv(out_dir)


CHECKS = ["users_key", "products_key", "order_lines_key", "lines_without_user",
          "lines_without_product", "rows_without_dataset"]


def key_audit(store: Store) -> DataFrame:
    """Violations of the intended keys and references, per tenant and check."""
    users, products, lines = store.users, store.products, store.order_lines

    def dup(df: DataFrame, keys: list[str], check: str) -> DataFrame:
        return (df.groupBy("business_id", *keys).agg(F.count(F.lit(1)).alias("_c"))
                .where(F.col("_c") > 1).groupBy("business_id")
                .agg(F.count(F.lit(1)).alias("violations")).withColumn("check_name", F.lit(check)))

    def orphan(df: DataFrame, dim: DataFrame, key: str, check: str) -> DataFrame:
        return (df.join(dim.select("business_id", key).distinct(), ["business_id", key], "left_anti")
                .groupBy("business_id").agg(F.count(F.lit(1)).alias("violations"))
                .withColumn("check_name", F.lit(check)))

    registered = store.datasets.select("business_id", F.col("id").alias("dataset_id"))
    unregistered = None
    for df in (users, products, lines):
        part = df.select("business_id", "dataset_id").join(registered, ["business_id", "dataset_id"],
                                                            "left_anti")
        unregistered = part if unregistered is None else unregistered.unionByName(part)
    found = (dup(users, ["user_id"], "users_key")
             .unionByName(dup(products, ["product_id"], "products_key"))
             .unionByName(dup(lines, ["order_id", "product_id"], "order_lines_key"))
             .unionByName(orphan(lines, users, "user_id", "lines_without_user"))
             .unionByName(orphan(lines, products, "product_id", "lines_without_product"))
             .unionByName(unregistered.groupBy("business_id").agg(F.count(F.lit(1)).alias("violations"))
                          .withColumn("check_name", F.lit("rows_without_dataset"))))
    tenants = (users.select("business_id").unionByName(products.select("business_id"))
               .unionByName(lines.select("business_id")).distinct())
    grid = tenants.select("business_id", F.explode(F.array(*[F.lit(c) for c in CHECKS])).alias("check_name"))
    return (grid.join(found, ["business_id", "check_name"], "left")
            .select("business_id", "check_name",
                    F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
            .orderBy("business_id", "check_name"))


def dataset_overlap(store: Store) -> DataFrame:
    """Pairs of a tenant's active uploads that hold the same order lines, and the revenue counted twice.

    Every different line is first reduced to the set of uploads that hold it, and lines are
    counted per set. Pairs are made once per set, not per line, so a file uploaded
    fifty times costs one set of fifty.
    """
    lines = active_lines(store, None)
    content = [c for c in lines.columns if c != "dataset_id"]
    holders = lines.groupBy(*content).agg(F.array_sort(F.collect_set("dataset_id")).alias("_sets"))
    sets = cut(holders.groupBy("business_id", "_sets").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_amount")))
    sizes = sets.select("business_id", "_lines", F.explode("_sets").alias("_id")).groupBy("business_id", "_id").agg(
        F.sum("_lines").alias("_size"))
    pairs = (sets.where(F.size("_sets") > 1)
             .select("*", F.posexplode("_sets").alias("_i", "dataset_a"))
             .select("*", F.explode(F.slice("_sets", F.col("_i") + 2, F.size("_sets"))).alias("dataset_b"))
             .groupBy("business_id", "dataset_a", "dataset_b")
             .agg(F.sum("_lines").alias("shared_lines"), money_sum(F.col("_amount")).alias("shared_revenue")))
    for side in ("a", "b"):
        size = sizes.select("business_id", F.col("_id").alias(f"dataset_{side}"), F.col("_size").alias(f"lines_{side}"))
        pairs = pairs.join(size, ["business_id", f"dataset_{side}"])
    return pairs.select("business_id", "dataset_a", "dataset_b", "lines_a", "lines_b", "shared_lines", "shared_revenue",
                        (F.col("shared_lines") / F.least("lines_a", "lines_b")).alias("share")) \
        .orderBy("dataset_a", "dataset_b")


# Reference SQL (DuckDB dialect).

DATASET_STATE_SQL = """
WITH a AS (
  SELECT action_id, min(requested_at) AS requested_at, min(dataset_id) AS dataset_id,
         min(business_id) AS business_id, min(lower(trim(action))) AS verb
  FROM dataset_actions WHERE lower(trim(action)) IN ('delete', 'restore') GROUP BY action_id),
ap AS (SELECT a.* FROM a JOIN datasets d ON d.id = a.dataset_id AND d.business_id = a.business_id),
l AS (SELECT dataset_id, count(DISTINCT action_id) AS n,
             arg_max(verb, (requested_at, action_id)) AS verb,
             max(requested_at) AS last_at FROM ap GROUP BY dataset_id)
SELECT d.id, d.business_id,
       CASE WHEN l.verb IS NOT NULL THEN l.verb = 'delete' ELSE coalesce(d.is_deleted, false) END AS is_deleted,
       coalesce(l.n, 0)::BIGINT AS applied_actions, l.last_at AS last_action_at
FROM datasets d LEFT JOIN l ON l.dataset_id = d.id ORDER BY d.id"""

DATASET_HISTORY_SQL = """
WITH c AS (
  SELECT dataset_id, sum((t = 'u')::INT) AS u, sum((t = 'p')::INT) AS p, sum((t = 'o')::INT) AS o FROM (
    SELECT dataset_id, 'u' AS t FROM users WHERE business_id = 1
    UNION ALL SELECT dataset_id, 'p' FROM products WHERE business_id = 1
    UNION ALL SELECT dataset_id, 'o' FROM order_lines WHERE business_id = 1) GROUP BY dataset_id),
d AS (SELECT d.*, (epoch_us(TIMESTAMP '2025-06-01 00:00:00') - epoch_us(created_at)) // 1000000 AS s
      FROM datasets d WHERE business_id = 1)
SELECT id, dataset_name, status, is_deleted, created_at,
       coalesce(c.u, 0)::BIGINT AS u_count, coalesce(c.p, 0)::BIGINT AS p_count,
       coalesce(c.o, 0)::BIGINT AS o_count,
       CASE WHEN s >= 86400 THEN CASE WHEN s // 86400 = 1 THEN '1 day ago' ELSE (s // 86400)::VARCHAR || ' days ago' END
            WHEN s >= 3600 THEN CASE WHEN s // 3600 = 1 THEN '1 hour ago' ELSE (s // 3600)::VARCHAR || ' hours ago' END
            WHEN s >= 60 THEN (s // 60)::VARCHAR || ' mins ago'
            ELSE 'just now' END AS time_str
FROM d LEFT JOIN c ON c.dataset_id = d.id ORDER BY created_at DESC, id DESC"""

DATASET_STATUS_SQL = """
SELECT id, status, coalesce(total_rows, 0) AS total_rows, coalesce(inserted_rows, 0) AS inserted,
       coalesce(failed_rows, 0) AS failed, coalesce(processing_time, 0.0) AS processing_time_seconds,
       CASE WHEN status = 'queued' THEN 1 + coalesce(sum((status IN ('queued', 'processing'))::INT)
            OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) ELSE 0 END::BIGINT AS queue_position,
       CASE WHEN coalesce(total_rows, 0) > 0
            THEN round(100.0 * (coalesce(inserted_rows, 0) + coalesce(failed_rows, 0)) / total_rows, 2)
            ELSE 0.0 END AS progress_percentage
FROM datasets WHERE business_id = 1 ORDER BY id"""

KEY_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT business_id FROM (SELECT business_id FROM users UNION ALL
             SELECT business_id FROM products UNION ALL SELECT business_id FROM order_lines)),
chk AS (SELECT business_id, c AS check_name FROM t, (VALUES ('users_key'), ('products_key'),
          ('order_lines_key'), ('lines_without_user'), ('lines_without_product'),
          ('rows_without_dataset')) v(c)),
f AS (
  SELECT business_id, 'users_key' AS check_name, count(*) AS v FROM
    (SELECT business_id, user_id FROM users GROUP BY ALL HAVING count(*) > 1) GROUP BY 1
  UNION ALL SELECT business_id, 'products_key', count(*) FROM
    (SELECT business_id, product_id FROM products GROUP BY ALL HAVING count(*) > 1) GROUP BY 1
  UNION ALL SELECT business_id, 'order_lines_key', count(*) FROM
    (SELECT business_id, order_id, product_id FROM order_lines GROUP BY ALL HAVING count(*) > 1) GROUP BY 1
  UNION ALL SELECT o.business_id, 'lines_without_user', count(*) FROM order_lines o
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.business_id = o.business_id AND u.user_id = o.user_id) GROUP BY 1
  UNION ALL SELECT o.business_id, 'lines_without_product', count(*) FROM order_lines o
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.business_id = o.business_id AND p.product_id = o.product_id) GROUP BY 1
  UNION ALL SELECT business_id, 'rows_without_dataset', count(*) FROM (
    SELECT business_id, dataset_id FROM users UNION ALL SELECT business_id, dataset_id FROM products
    UNION ALL SELECT business_id, dataset_id FROM order_lines) r
    WHERE NOT EXISTS (SELECT 1 FROM datasets d WHERE d.business_id = r.business_id AND d.id = r.dataset_id) GROUP BY 1)
SELECT chk.business_id, chk.check_name, coalesce(f.v, 0)::BIGINT AS violations
FROM chk LEFT JOIN f USING (business_id, check_name) ORDER BY 1, 2"""

DATASET_OVERLAP_SQL = """
WITH l AS (
  SELECT DISTINCT o.* FROM order_lines o JOIN datasets d ON d.business_id = o.business_id AND d.id = o.dataset_id
  WHERE coalesce(d.is_deleted, false) = false),
n AS (SELECT dataset_id, count(*) AS lines FROM l GROUP BY 1)
SELECT a.business_id, a.dataset_id AS dataset_a, b.dataset_id AS dataset_b, any_value(na.lines) AS lines_a,
       any_value(nb.lines) AS lines_b, count(*) AS shared_lines,
       CAST(sum(a.total_amount) AS DECIMAL(28,4)) AS shared_revenue,
       count(*) / least(any_value(na.lines), any_value(nb.lines)) AS share
FROM l a JOIN l b USING (business_id, order_id, user_id, product_id, quantity, order_date, total_amount,
                         payment_method, order_status)
JOIN n na ON na.dataset_id = a.dataset_id JOIN n nb ON nb.dataset_id = b.dataset_id
WHERE a.dataset_id < b.dataset_id GROUP BY 1, 2, 3 ORDER BY 2, 3"""
