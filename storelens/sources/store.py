"""The Parquet store: stored tables of every tenant.

A store directory holds one Parquet dataset per table (``order_lines``,
``users``, ``products``, ``datasets`` and the optional ``dataset_actions``,
``upload_requests``, ``upload_lines``, ``scenario_levers``, ``upload_errors``).
Each table may be a single file ``<name>.parquet`` or a folder of that name,
possibly partitioned by ``business_id``. Reading is lazy: nothing is scanned
until an action runs, and Catalyst pushes tenant predicates and column
projections down into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("total_amount", T.DecimalType(18, 4)),
    T.StructField("payment_method", T.StringType()),
    T.StructField("order_status", T.StringType()),
])

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("email", T.StringType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(18, 4)),
    T.StructField("brand", T.StringType()),
    T.StructField("discount", T.DecimalType(18, 4)),
    T.StructField("stock", T.IntegerType()),
    T.StructField("cost_price", T.DecimalType(18, 4)),
])

DATASETS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("inserted_rows", T.LongType()),
    T.StructField("failed_rows", T.LongType()),
    T.StructField("processing_time", T.DoubleType()),
])

DATASET_ACTIONS_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

UPLOAD_REQUESTS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("clear_data", T.BooleanType()),
    T.StructField("column_mapping", T.StringType()),
])

UPLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

SCENARIO_LEVERS_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.StringType()),
    T.StructField("lever", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

UPLOAD_ERRORS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("raw_data", T.StringType()),
])

UPLOAD_ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
])

UPLOAD_LEDGER_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("cleared", T.BooleanType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("inserted_rows", T.LongType()),
    T.StructField("failed_rows", T.LongType()),
    T.StructField("processing_time", T.DoubleType()),
])

DATASET_FLAGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("version", T.TimestampType()),
])

STORE_VERSIONS_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("last_load", T.LongType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "users": USERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "datasets": DATASETS_SCHEMA,
    "dataset_actions": DATASET_ACTIONS_SCHEMA,
    "upload_requests": UPLOAD_REQUESTS_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "scenario_levers": SCENARIO_LEVERS_SCHEMA,
    "upload_errors": UPLOAD_ERRORS_SCHEMA,
    "upload_ledger": UPLOAD_LEDGER_SCHEMA,
    "upload_attempts": UPLOAD_ATTEMPTS_SCHEMA,
    "dataset_flags": DATASET_FLAGS_SCHEMA,
    "store_versions": STORE_VERSIONS_SCHEMA,
}

FACT_TABLES = ("users", "products", "order_lines")
VERSION_TABLES = ("upload_ledger", "dataset_flags")


def exists(path: str) -> bool:
    """Whether a path exists, on any file system that Spark can read."""
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def make_folder(path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(place)


def table_path(root: str, name: str) -> str | None:
    """Locate a table under ``root`` as ``name.parquet`` or ``name/``."""
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if exists(candidate):
            return candidate
    return None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared column order and types.

    A missing optional table reads as empty, so a fresh store works.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if path is None:
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def current_loads(ledger: DataFrame) -> DataFrame:
    """The ledger row of each upload's newest load."""
    newest = ledger.groupBy("upload_id").agg(F.max_by(F.struct(*ledger.columns), "load_id").alias("_row"))
    return newest.select("_row.*")


@dataclass(frozen=True)
class Store:
    """Lazy handles on the stored tables of one store directory.

    An opened store is one version of the data: the list of finished loads and
    the deleted flags are looked up once, and every table shows the rows that these allow, however much
    later it is read. Open the store again to see newer loads and deletes.

    Users, products and order lines lie in ``data_root``. Compacting the store writes them to a new
    folder, in which loads up to ``last_load`` are settled: their rows are shown as they are.
    """

    spark: SparkSession
    root: str
    data_root: str
    last_load: int = 0
    _cache: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        if not exists(root):
            raise FileNotFoundError(f"no store at {root}")
        root = root.rstrip("/")
        newest = None
        if table_path(root, "store_versions"):
            newest = read_table(spark, root, "store_versions").orderBy(F.desc("version")).first()
        store = cls(spark, root, f"{root}/{newest.folder}", newest.last_load) if newest else cls(spark, root, root)
        for name in VERSION_TABLES:
            # Reading a table keeps the files found now; a missing one stays missing.
            store._cache[name] = read_table(spark, store.root, name) if table_path(store.root, name) else None
        return store

    def folder_of(self, name: str) -> str:
        """Where a table's files lie; an import puts the registry of datasets beside the rows it brings."""
        moved = name in FACT_TABLES or name == "datasets" and table_path(self.data_root, name)
        return self.data_root if moved else self.root

    def table(self, name: str) -> DataFrame:
        if name in VERSION_TABLES and self._cache.get(name) is None:
            return self.spark.createDataFrame([], SCHEMAS[name])
        if name not in self._cache:
            df = read_table(self.spark, self.folder_of(name), name)
            if name in FACT_TABLES or name == "upload_errors":
                df = self._visible(df, clearing=name in FACT_TABLES)
            elif name == "datasets":
                df = self._registry(df)
            self._cache[name] = df
        return self._cache[name]

    def _visible(self, df: DataFrame, clearing: bool) -> DataFrame:
        """Rows stored before the first load, and those of each upload's newest finished load.

        With ``clearing``, rows that a later ``clear_data`` upload of their
        tenant replaced are hidden. The ledger has one row per load. Whether the store was ever
        loaded into is looked up after the files of ``df``, as these may hold rows of a load that began since.
        """
        settled = self.last_load if clearing else 0
        if table_path(self.root, "upload_attempts") is None:
            return df
        attempts = read_table(self.spark, self.root, "upload_attempts").where(F.col("load_id") > settled)
        if settled and attempts.isEmpty():
            return df
        loads = current_loads(self.table("upload_ledger")).withColumn("_order", F.struct("requested_at", "upload_id"))
        shown = F.lit(True)
        if clearing:
            clears = loads.where("cleared").groupBy("business_id").agg(
                F.max("_order").alias("_clear"), F.max(F.when(F.col("load_id") > settled, F.col("_order"))).alias("_new_clear"))
            loads = loads.join(clears, "business_id", "left")
            shown = F.coalesce(F.col("_order") >= F.when(F.col("load_id") > settled, F.col("_clear"))
                               .otherwise(F.col("_new_clear")), F.lit(True))
        # New loads are found by their load id, settled ones by the dataset id that their rows now bear.
        known = loads.select("business_id", F.when(F.col("load_id") > settled, F.col("load_id")).otherwise(F.col("dataset_id"))
                             .alias("dataset_id"), F.col("dataset_id").alias("_dataset"), shown.alias("_shown"))
        if settled:
            replaced = loads.where((F.col("load_id") > settled) & (F.col("dataset_id") <= settled))
            known = known.unionByName(replaced.select("business_id", "dataset_id", F.col("dataset_id").alias("_dataset"),
                                                      F.lit(False).alias("_shown")))
        older = F.coalesce(F.col("dataset_id") < attempts.select(F.min("load_id")).scalar(), F.lit(True))
        rows = df.join(known, ["business_id", "dataset_id"], "left")
        if clearing:
            rows = rows.join(clears.select("business_id", "_new_clear"), "business_id", "left")
            older = older & F.col("_new_clear").isNull()
        return rows.where(F.coalesce("_shown", older)).withColumn("dataset_id", F.coalesce("_dataset", "dataset_id")) \
            .select(*df.columns)

    def _registry(self, df: DataFrame) -> DataFrame:
        """Registered datasets and loaded uploads, with the newest recorded deleted flags."""
        if self._cache["upload_ledger"] is not None:
            loads = current_loads(self.table("upload_ledger"))
            df = df.unionByName(loads.select(
                F.col("dataset_id").alias("id"), "business_id",
                F.concat(F.lit("upload "), F.col("upload_id").cast("string")).alias("dataset_name"), "status",
                F.lit(False).alias("is_deleted"), F.col("requested_at").alias("created_at"),
                "total_rows", "inserted_rows", "failed_rows", "processing_time"))
        if self._cache["dataset_flags"] is not None:
            flags = self.table("dataset_flags").groupBy("id").agg(F.max_by("is_deleted", "version").alias("_flag"))
            df = df.join(flags, "id", "left").withColumn("is_deleted", F.coalesce("_flag", "is_deleted")) \
                .select(*df.columns)
        return df

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def datasets(self) -> DataFrame:
        return self.table("datasets")

    @property
    def dataset_actions(self) -> DataFrame:
        return self.table("dataset_actions")

    @property
    def scenario_levers(self) -> DataFrame:
        return self.table("scenario_levers")

    @property
    def upload_requests(self) -> DataFrame:
        return self.table("upload_requests")

    @property
    def upload_lines(self) -> DataFrame:
        return self.table("upload_lines")

    def with_datasets(self, datasets: DataFrame) -> "Store":
        """A view of this store with another registry (e.g. after soft deletes)."""
        return self.with_tables(datasets=datasets)

    def with_tables(self, **tables: DataFrame) -> "Store":
        """This version of the store with other rows in some tables."""
        return replace(self, _cache=self._cache | tables)


# Column layout of order-detail exports.
ORDER_DETAILS_COLUMNS = ("user_id string, product_id string, Date date, Quantity int, "
                         "Total_Revenue decimal(18,4), Payment_Method string, Customer string, "
                         "Country string, Gender string, Age int, Product string, Category string")
