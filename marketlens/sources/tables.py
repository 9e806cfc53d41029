"""Fixed schemas for every input table and a reader that applies them.

Each extract table holds, per extract day ``dt``, every row created or
changed that day.  Reading with an explicit schema means a new column in a
later extract never changes what a job sees, and Spark skips schema
inference.  Filters and projections written against these frames reach the
Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE[name]


def _schema(spec: str) -> T.StructType:
    """Parse ``"name type, name type"`` (decimal written without spaces)."""
    fields = []
    for part in spec.split(", ") if ", " in spec else spec.split(","):
        name, typ = part.strip().split()
        fields.append(T.StructField(name, _type(typ), True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "trade_orders": _schema(
        "order_id bigint, parent_order_id bigint, order_type int, status int, order_source string,"
        " paid int, refund int, shop_id bigint, shop_name string, buyer_id bigint,"
        " buyer_shop_id bigint, buyer_shop_name string, seller_id bigint, total_money decimal(12,2),"
        " freight_money decimal(10,2), discount_money decimal(12,2), group_leader_shop_id bigint,"
        " group_leader_user_id bigint, group_purchase_commission decimal(14,2), buyer_memo string,"
        " payment_time timestamp, create_time timestamp, modify_time timestamp, dt date"
    ),
    "trade_order_lines": _schema(
        "id bigint, order_id bigint, item_id bigint, sku_id bigint, cid bigint, brand_id bigint,"
        " item_name string, sku_pic_url string, num decimal(24,8), item_original_price decimal(12,2),"
        " cost_price decimal(12,2), payment_price decimal(12,2), shop_id bigint, seller_id bigint,"
        " create_time timestamp, modify_time timestamp, dt date"
    ),
    "refund_requests": _schema(
        "id bigint, refund_no string, order_id bigint, shop_id bigint, buyer_id bigint, type int,"
        " refund_status int, refund_reason string, refund_total_money decimal(12,2),"
        " refund_group_commission decimal(14,2), group_leader_shop_id bigint,"
        " create_time timestamp, modify_time timestamp, dt date"
    ),
    "refund_request_lines": _schema(
        "id bigint, refund_id bigint, order_id bigint, item_id bigint, sku_id bigint, item_name string,"
        " sku_pic_url string, refund_num decimal(18,2), refund_price decimal(12,2),"
        " refund_money decimal(12,2), create_time timestamp, modify_time timestamp, dt date"
    ),
    "outbound_bills": _schema(
        "id bigint, order_id bigint, shop_id bigint, type int, status int, buyer_shop_id bigint,"
        " buyer_shop_name string, warehouse_code string, warehouse_name string,"
        " create_time timestamp, modify_time timestamp, dt date"
    ),
    "outbound_bill_lines": _schema(
        "id bigint, outbound_bill_id bigint, order_id bigint, order_detail_id bigint, item_id bigint,"
        " sku_id bigint, cid bigint, brand_id bigint, item_name string, order_num decimal(18,2),"
        " price decimal(12,2), real_outbound_num decimal(18,2), create_time timestamp, dt date"
    ),
    "goods_items": _schema(
        "item_id bigint, shop_id bigint, seller_id bigint, brand_id bigint, cid bigint, item_name string,"
        " status int, shelve_time timestamp, create_time timestamp, update_time timestamp, dt date"
    ),
    "order_deliveries": _schema(
        "id bigint, order_id bigint, kind int, province_name string, city_name string, district_name string,"
        " pick_id bigint, pick_name string, create_time timestamp, modify_time timestamp, dt date"
    ),
    "stock_lots": _schema(
        "id bigint, shop_id bigint, warehouse_code string, warehouse_name string, item_id bigint, sku_id bigint,"
        " sku_code string, item_name string, brand_id bigint, brand_name string, inbound_num decimal(20,4),"
        " used_num decimal(20,4), price decimal(20,4), create_time timestamp, update_time timestamp, dt date"
    ),
    "shop_members": _schema(
        "id bigint, shop_id bigint, vip_name string, user_id bigint, user_grade_code int, grade_name string,"
        " vip_status int, create_time timestamp, modify_time timestamp, dt date"
    ),
    "shop_links": _schema(
        "id bigint, shop_id bigint, kind int, user_id bigint, store_shop_id bigint, store_shop_name string,"
        " status int, create_time timestamp, dt date"
    ),
    "goods_categories": _schema("cid bigint, parent_cid bigint, name string, level int"),
    "shop_profiles": _schema(
        "shop_id bigint, shop_name string, operation_status int, shop_type string, province_name string,"
        " plat_industry_rel_id bigint, industry_name string, create_time timestamp"
    ),
    "ip_ranges": _schema("ip_start bigint, ip_end bigint, location string"),
    "click_log": _schema("line string, received_at timestamp, collector_host string"),
    "binlog_entries": T.StructType(
        [
            T.StructField("log_file", T.StringType()),
            T.StructField("log_offset", T.LongType()),
            T.StructField("execute_time", T.LongType()),
            T.StructField("schema_name", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("entry_type", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField(
                "rows",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("before", T.MapType(T.StringType(), T.StringType())),
                            T.StructField("after", T.MapType(T.StringType(), T.StringType())),
                        ]
                    )
                ),
            ),
        ]
    ),
}


class Extracts:
    """Typed access to the tables under one root folder.

    ``root`` holds one Parquet dataset per table, named ``<table>.parquet``
    (a single file or a folder of files, optionally partitioned by ``dt``).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.stream_path(name))

    def stream_path(self, name: str) -> str:
        """A path the streaming file source accepts: the folder, or a glob naming the single file."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(conf)
        if fs.exists(p) and fs.getFileStatus(p).isDirectory():
            return self.path(name)
        return f"{self.root}/{name}.parque[t]"

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


class CreatedWithin(Extracts):
    """Extracts limited to rows created from day ``since`` to day ``until``; None leaves that end open.

    Every version of a row keeps its creation time, so the limit holds before
    current versions are taken and reaches the scan.  No extract holds a row
    before its creation day, so earlier extract days are skipped as well;
    later ones may hold newer versions and are read.
    """

    def __init__(self, spark: SparkSession, root: str, since: _dt.date | None = None, until: _dt.date | None = None):
        super().__init__(spark, root)
        self.since = since
        self.until = until

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        if not {"create_time", "dt"} <= set(df.columns):
            return df
        if self.since is not None:
            first = F.lit(f"{self.since} 00:00:00").cast("timestamp")
            df = df.where((F.col("create_time") >= first) & (F.col("dt") >= F.lit(self.since).cast("date")))
        if self.until is not None:
            after = F.lit(f"{self.until + _dt.timedelta(days=1)} 00:00:00").cast("timestamp")
            df = df.where(F.col("create_time") < after)
        return df
