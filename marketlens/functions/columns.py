"""Business definitions as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "OPEN_END",
    "money",
    "to_money_sum",
    "to_qty_sum",
    "safe_ratio",
    "ratio_rounded",
    "change_time",
    "channel_v2",
    "channel_v1",
    "po_flag",
    "blank",
    "visitor_of",
    "ip_number",
    "split_region",
    "status_label",
    "ORDER_STATUS_LABELS",
    "seconds_between",
    "sum0",
]

# Open-ended validity of the current version in a history table.
OPEN_END = "9999-12-31"

# Order status codes and their labels, as the order system defines them.
ORDER_STATUS_LABELS = {
    0: "系统处理中",
    1: "待付款",
    2: "待配送",
    3: "待收货",
    4: "待评价",
    5: "已完成",
    6: "已取消",
    7: "已关闭",
    8: "已删除",
    9: "订单过期",
    10: "待付尾款",
    11: "未付尾款",
}


def money(expr: Column, precision: int = 18) -> Column:
    """Round half up to cents and fix the type, as every money column is stored."""
    return F.round(expr, 2).cast(f"decimal({precision},2)")


def sum0(expr: Column) -> Column:
    """Sum that skips nulls and gives 0 when every input is null."""
    return F.coalesce(F.sum(expr), F.lit(0))


def to_money_sum(expr: Column) -> Column:
    """Total of a money column as decimal(38,2); 0 when nothing is summed."""
    return F.coalesce(F.sum(expr), F.lit(0)).cast("decimal(38,2)")


def to_qty_sum(expr: Column) -> Column:
    """Total of a quantity column as decimal(38,8); 0 when nothing is summed."""
    return F.coalesce(F.sum(expr), F.lit(0)).cast("decimal(38,8)")


def safe_ratio(num: Column, den: Column) -> Column:
    """True division as a double, 0 on a zero or missing divisor."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_rounded(num: Column, den: Column, places: int) -> Column:
    """Ratio rounded half up to ``places`` decimals, 0 on a zero divisor.

    The division runs in decimal so that halves round exactly.  Operands are
    narrowed to ``decimal(20,2)`` (cents, and counts below 10**18) so that
    Spark keeps 18 digits of the quotient; wider operands would leave only
    6, and rounding those again to ``places`` could round a half twice.
    """
    q = F.try_divide(num.cast("decimal(20,2)"), den.cast("decimal(20,2)"))
    return F.coalesce(F.round(q, places).cast("double"), F.lit(0.0))


def change_time(modified: str = "modify_time", created: str = "create_time") -> Column:
    """When a row version took effect: its modification time, else its creation time."""
    return F.coalesce(F.col(modified), F.col(created))


def channel_v2(order_type: Column) -> Column:
    """Sales channel: 1 retail (TC), 11 group buy (TG), anything else wholesale (TB)."""
    return (
        F.when(order_type.isNull(), F.lit(None).cast("string"))
        .when(order_type == 1, F.lit("TC"))
        .when(order_type == 11, F.lit("TG"))
        .otherwise(F.lit("TB"))
    )


def channel_v1(order_type: Column) -> Column:
    """First-generation channel: retail (TC) for type 1, wholesale (TB) for the rest."""
    return F.when(order_type == 1, F.lit("TC")).otherwise(F.lit("TB"))


def po_flag(type_col: Column, codes=(6, 8)) -> Column:
    """``PO`` for purchase orders (order types 6 and 8; refund types 2 and 4)."""
    return F.when(type_col.isin(*codes), F.lit("PO")).otherwise(F.lit(None).cast("string"))


def blank(expr: Column) -> Column:
    """True when a text is null or only spaces."""
    return expr.isNull() | (F.trim(expr) == "")


def visitor_of(login_token: Column, ip: Column) -> Column:
    """A visitor is the login token, or the IP address for anonymous visits."""
    return F.when(~blank(login_token), login_token).otherwise(ip)


_IP_RE = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"


def ip_number(ip: Column) -> Column:
    """Dotted IPv4 text as an unsigned 32-bit number in a bigint; null if malformed."""
    parts = [F.regexp_extract(ip, _IP_RE, i).cast("bigint") for i in range(1, 5)]
    ok = ip.rlike(_IP_RE)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value).otherwise(F.lit(None).cast("bigint"))


def split_region(location: Column) -> tuple[Column, Column]:
    """Split a location into (province, city).

    At the first 省 when text follows it, else at the first 市 when text
    follows it; otherwise the city is '' and the province is the text before
    the first 市 (all of it when there is none).
    """
    p_sheng = F.instr(location, "省")
    p_shi = F.instr(location, "市")
    n = F.length(location)
    by_sheng = (p_sheng > 0) & (p_sheng < n)
    by_shi = (p_shi > 0) & (p_shi < n)
    province = (
        F.when(by_sheng, F.substring(location, F.lit(1), p_sheng))
        .when(by_shi, F.substring(location, F.lit(1), p_shi))
        .otherwise(F.substring_index(location, "市", 1))
    )
    city = (
        F.when(by_sheng, F.substring(location, p_sheng + 1, n))
        .when(by_shi, F.substring(location, p_shi + 1, n))
        .otherwise(F.lit(""))
    )
    return province, city


def status_label(status: Column) -> Column:
    """Order status label; null for a code outside the fixed list."""
    pairs = []
    for code, label in ORDER_STATUS_LABELS.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), status)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6
