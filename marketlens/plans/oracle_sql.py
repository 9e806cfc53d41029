"""Independent SQL statements of what several queries return.

Each statement runs in DuckDB over views named after the input tables and
is compared with the Spark job in the tests.  They share only the
definition of a current version, written here once as SQL.
"""

from __future__ import annotations


def current(table: str, key: str, modified: str = "modify_time", where: str = "TRUE") -> str:
    """SQL for the current version per key: latest change time, later extract day on a tie."""
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY coalesce({modified}, create_time) DESC, dt DESC) AS rn FROM {table} WHERE {where}) WHERE rn = 1"
    )


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def half_up_share(num: str, den: str, places: int) -> str:
    """Exact half-up rounding of a non-negative money ratio, 0 on a zero divisor."""
    scale = 10**places
    a, t = f"CAST(({num}) * 100 AS HUGEINT)", f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN 0.0 "
        f"ELSE CAST(({a} * {2 * scale} + {t}) // (2 * {t}) AS DOUBLE) / {scale} END"
    )


ORDER_LINES_V1_SQL = f"""
WITH o AS ({current('trade_orders', 'order_id')}),
     l AS ({current('trade_order_lines', 'id')})
SELECT l.id AS line_id, l.order_id, l.shop_id, o.buyer_id, l.sku_id, l.item_name, l.num,
       CAST(round(coalesce(l.num, 0) * coalesce(l.item_original_price, 0), 2) AS DECIMAL(18,2)) AS list_amount,
       CAST(round(round(coalesce(l.num, 0) * coalesce(l.item_original_price, 0), 2)
                  - coalesce(l.cost_price, 0) * coalesce(l.num, 0), 2) AS DECIMAL(18,2)) AS profit,
       CASE WHEN o.order_type = 1 THEN 'TC' ELSE 'TB' END AS channel,
       CASE WHEN o.order_type IN (6, 8) THEN 'PO' END AS po_type,
       o.paid, o.refund, coalesce(o.paid = 2 AND o.refund = 0, false) AS settled,
       {utc_date('l.create_time')} AS order_day
FROM l LEFT JOIN o ON l.order_id = o.order_id
"""

SHIPMENT_LINES_V1_SQL = f"""
WITH b AS ({current('outbound_bills', 'id')}),
     l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC) AS rn
                                      FROM outbound_bill_lines) WHERE rn = 1)
SELECT l.id AS line_id, l.outbound_bill_id AS bill_id, l.order_id, l.order_detail_id, b.shop_id,
       b.type AS bill_type, b.status AS bill_status, coalesce(b.type IN (9, 10), false) AS is_return,
       l.sku_id, l.order_num, l.real_outbound_num, l.price, {utc_date('l.create_time')} AS ship_day
FROM l LEFT JOIN b ON l.outbound_bill_id = b.id
"""

REFUND_FACT_SQL = f"""
WITH r AS ({current('refund_requests', 'id')}),
     o AS ({current('trade_orders', 'order_id', where='parent_order_id <> 0')}),
     rl AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC) AS rn
                                       FROM refund_request_lines) WHERE rn = 1)
SELECT rl.id AS line_id, rl.refund_id, r.order_id, r.shop_id, r.refund_status, r.refund_reason,
       r.type AS request_type, r.group_leader_shop_id, rl.sku_id, rl.refund_num, rl.refund_price,
       CAST(round(rl.refund_num * rl.refund_price, 2) AS DECIMAL(18,2)) AS refund_amount,
       CASE WHEN o.order_type IS NULL THEN NULL WHEN o.order_type = 11 THEN 'TG'
            WHEN o.order_type = 1 THEN 'TC' ELSE 'TB' END AS channel,
       CASE WHEN r.type IN (2, 4) THEN 'PO' END AS po_flag,
       {utc_date('r.create_time')} AS refund_day
FROM rl JOIN r ON rl.refund_id = r.id LEFT JOIN o ON r.order_id = o.order_id
"""

CATEGORY_PATHS_SQL = """
SELECT l.cid AS leaf_cid, l.name AS leaf_name, m.cid AS mid_cid, m.name AS mid_name,
       t.cid AS top_cid, t.name AS top_name,
       CASE WHEN m.cid IS NOT NULL AND t.cid IS NOT NULL THEN l.name || '/' || m.name || '/' || t.name END AS path
FROM goods_categories l
LEFT JOIN goods_categories m ON m.cid = l.parent_cid
LEFT JOIN goods_categories t ON t.cid = m.parent_cid
WHERE l.level = 3
"""

SKU_UNITS_SQL = f"""
WITH l AS ({current('trade_order_lines', 'id')})
SELECT shop_id, sku_id, CAST(coalesce(sum(num), 0) AS DECIMAL(38,8)) AS qty, count(*) AS lines
FROM l GROUP BY shop_id, sku_id
"""

NEWEST_ITEMS_SQL = f"""
WITH i AS ({current('goods_items', 'item_id', modified='update_time')})
SELECT * FROM (
  SELECT shop_id,
         CAST(row_number() OVER (PARTITION BY shop_id ORDER BY create_time DESC, item_id DESC) AS INTEGER) AS rank,
         item_id, item_name, status, timezone('UTC', create_time) AS create_time
  FROM i) WHERE rank <= 10
"""

TOP_PRODUCTS_BY_SALES_SQL = f"""
WITH v1 AS ({ORDER_LINES_V1_SQL}),
agg AS (
  SELECT shop_id, item_name, sum(list_amount) AS amount, count(DISTINCT buyer_id) AS buyers
  FROM v1
  WHERE settled AND po_type IS NULL AND order_day BETWEEN DATE '2026-03-13' AND DATE '2026-03-20'
  GROUP BY shop_id, item_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY amount DESC, item_name ASC NULLS LAST) AS rnk,
         sum(amount) OVER (PARTITION BY shop_id) AS total
  FROM agg)
SELECT shop_id, CAST(rnk AS INTEGER) AS rank, item_name, CAST(amount AS DECIMAL(38,2)) AS amount, buyers,
       {half_up_share('amount', 'total', 4)} AS share
FROM ranked WHERE rnk <= 10
"""

ORDERS_BY_STATUS_SQL = f"""
WITH o AS ({current('trade_orders', 'order_id', where='parent_order_id <> 0')})
SELECT status,
       CASE status WHEN 0 THEN '系统处理中' WHEN 1 THEN '待付款' WHEN 2 THEN '待配送' WHEN 3 THEN '待收货'
                   WHEN 4 THEN '待评价' WHEN 5 THEN '已完成' WHEN 6 THEN '已取消' WHEN 7 THEN '已关闭'
                   WHEN 8 THEN '已删除' WHEN 9 THEN '订单过期' WHEN 10 THEN '待付尾款' WHEN 11 THEN '未付尾款' END
         AS status_name,
       count(DISTINCT order_id) AS orders
FROM o GROUP BY status
"""

PAYMENTS_BY_HOUR_SQL = f"""
WITH o AS ({current('trade_orders', 'order_id', where='parent_order_id <> 0')})
SELECT CAST(hour(timezone('UTC', payment_time)) AS INTEGER) AS pay_hour, count(DISTINCT order_id) AS paid_orders
FROM o WHERE paid = 2 AND payment_time IS NOT NULL GROUP BY 1
"""

SHOP_CENSUS_SQL = """
SELECT count(*) AS shops,
       count(*) FILTER (WHERE operation_status = 1) AS open_shops,
       count(*) FILTER (WHERE operation_status = 2) AS closed_shops,
       count(*) FILTER (WHERE shop_type = '1') AS type_1,
       count(*) FILTER (WHERE shop_type = '2') AS type_2,
       count(*) FILTER (WHERE shop_type = '3') AS type_3
FROM shop_profiles
"""

SHOPS_BY_PROVINCE_SQL = "SELECT province_name, count(*) AS shops FROM shop_profiles GROUP BY province_name"

LISTED_ITEMS_SQL = f"""
WITH i AS ({current('goods_items', 'item_id', modified='update_time')})
SELECT shop_id, count(DISTINCT item_id) AS items, count(DISTINCT item_id) FILTER (WHERE status = 4) AS listed_items
FROM i GROUP BY shop_id
"""

SKU_PAYMENT_FUNNEL_SQL = f"""
WITH v1 AS ({ORDER_LINES_V1_SQL.replace('FROM l LEFT JOIN o', 'FROM l JOIN o')})
SELECT sku_id, count(DISTINCT order_id) AS orders, CAST(sum(list_amount) AS DECIMAL(38,2)) AS amount,
       count(DISTINCT order_id) FILTER (WHERE paid = 2) AS paid_orders,
       CAST(coalesce(sum(list_amount) FILTER (WHERE paid = 2), 0) AS DECIMAL(38,2)) AS paid_amount,
       CAST(count(DISTINCT buyer_id) FILTER (WHERE paid = 2) AS DOUBLE) / count(DISTINCT order_id)
         AS paying_buyers_per_order
FROM v1 WHERE sku_id IS NOT NULL GROUP BY sku_id
"""

HISTORY_AS_OF_SQL = f"""
WITH o AS ({current('trade_orders', 'order_id',
                   where="parent_order_id <> 0 AND coalesce(modify_time, create_time) < TIMESTAMPTZ '2026-03-16 00:00:00+00'")})
SELECT order_id, status, paid, refund, total_money,
       {utc_date('coalesce(modify_time, create_time)')} AS as_of_change_day
FROM o
"""


CHILD_ORDERS = current('trade_orders', 'order_id', where='parent_order_id <> 0')
CURRENT_LINES = current('trade_order_lines', 'id')
CURRENT_ITEMS = current('goods_items', 'item_id', modified='update_time')

ORDER_FACT_SQL = f"""
WITH o AS ({CHILD_ORDERS}),
     l AS ({CURRENT_LINES}),
     r AS (SELECT DISTINCT order_id FROM ({current('refund_requests', 'id')}) WHERE refund_status = 6)
SELECT o.order_id, l.id AS line_id, o.shop_id, coalesce(o.buyer_id, o.buyer_shop_id) AS buyer_id,
       CASE WHEN o.order_type IS NULL THEN NULL WHEN o.order_type = 1 THEN 'TC' WHEN o.order_type = 11 THEN 'TG'
            ELSE 'TB' END AS channel,
       CASE WHEN o.order_type IN (6, 8) THEN 'PO' END AS po_flag, o.paid,
       CASE WHEN r.order_id IS NOT NULL THEN 6 ELSE 0 END AS refund_flag, o.order_source,
       l.sku_id, l.item_id, l.item_name, l.num, l.payment_price,
       CAST(round(l.num * l.payment_price, 2) AS DECIMAL(18,2)) AS amount,
       CAST(round((l.item_original_price - l.cost_price) * l.num, 2) AS DECIMAL(18,2)) AS income,
       {utc_date('o.create_time')} AS order_day
FROM o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id
"""

SHIPMENT_FACT_SQL = f"""
WITH b AS ({current('outbound_bills', 'id')}),
     o AS ({CHILD_ORDERS}),
     l AS ({CURRENT_LINES}),
     sl AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC) AS rn
                                       FROM outbound_bill_lines) WHERE rn = 1)
SELECT sl.id AS line_id, sl.outbound_bill_id AS bill_id, sl.order_id, sl.order_detail_id, b.shop_id, b.buyer_shop_id,
       b.type AS bill_type, sl.sku_id, sl.real_outbound_num AS qty, sl.price, l.cost_price,
       CAST(round(sl.real_outbound_num * sl.price, 2) AS DECIMAL(18,2)) AS amount,
       {utc_date('b.create_time')} AS ship_day
FROM sl JOIN b ON sl.outbound_bill_id = b.id
LEFT JOIN l ON l.id = sl.order_detail_id
WHERE b.order_id IN (SELECT order_id FROM o WHERE order_type IS NOT NULL AND order_type <> 1)
"""

ITEM_DIM_SQL = f"""
WITH i AS ({CURRENT_ITEMS})
SELECT i.item_id, i.shop_id, i.item_name, i.cid, c.name AS category_name, i.status,
       coalesce(i.status = 4, false) AS listed,
       CASE WHEN i.status = 4 THEN timezone('UTC', i.shelve_time) END AS listing_time,
       timezone('UTC', i.create_time) AS create_time
FROM i LEFT JOIN goods_categories c ON c.cid = i.cid
"""

SKU_DIM_SQL = f"""
WITH i AS ({CURRENT_ITEMS}),
v AS (SELECT *, row_number() OVER (
        ORDER BY coalesce(modify_time, create_time) NULLS FIRST, id NULLS FIRST, dt NULLS FIRST, modify_time IS NOT NULL) AS age
      FROM trade_order_lines WHERE sku_id IS NOT NULL),
newest AS (SELECT * FROM v WHERE age IN (SELECT max(age) FROM v GROUP BY sku_id)),
latest AS (SELECT sku_id, arg_max(sku_pic_url, age) FILTER (sku_pic_url IS NOT NULL) AS picture_url,
                  arg_max(item_original_price, age) FILTER (item_original_price IS NOT NULL) AS list_price,
                  arg_max(cost_price, age) FILTER (cost_price IS NOT NULL) AS cost_price
           FROM v GROUP BY sku_id),
named AS (SELECT n.sku_id, n.item_id, CASE WHEN i.item_id IS NULL THEN n.item_name ELSE i.item_name END AS item_name,
                 CASE WHEN i.item_id IS NULL THEN n.cid ELSE i.cid END AS cid, i.status
          FROM newest n LEFT JOIN i ON i.item_id = n.item_id)
SELECT sku_id, item_id, item_name, cid, (SELECT max(name) FROM goods_categories c WHERE c.cid = named.cid) AS category_name,
       status, picture_url, list_price, cost_price
FROM named JOIN latest USING (sku_id)
"""

ORDER_HISTORY_SQL = f"""
WITH rows AS (
  SELECT DISTINCT * FROM trade_orders WHERE parent_order_id <> 0),
day_win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {utc_date('coalesce(modify_time, create_time)')} AS valid_from,
           row_number() OVER (PARTITION BY order_id, {utc_date('coalesce(modify_time, create_time)')}
                              ORDER BY coalesce(modify_time, create_time) DESC, dt DESC) AS rn
    FROM rows) WHERE rn = 1)
SELECT order_id, parent_order_id, order_type, status, order_source, paid, refund, shop_id, shop_name, buyer_id,
       buyer_shop_id, buyer_shop_name, seller_id, total_money, freight_money, discount_money, group_leader_shop_id,
       group_leader_user_id, group_purchase_commission, buyer_memo, timezone('UTC', payment_time) AS payment_time,
       timezone('UTC', create_time) AS create_time, timezone('UTC', modify_time) AS modify_time, valid_from,
       coalesce(CAST(lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE),
                DATE '9999-12-31') AS valid_to
FROM day_win
"""

SCAN_PERIOD_SQL = """
SELECT 'day' AS period, DATE '2026-03-20' AS period_label, id, dt FROM trade_order_lines WHERE dt = DATE '2026-03-20'
UNION ALL
SELECT 'week', DATE '2026-03-20', id, dt FROM trade_order_lines WHERE dt BETWEEN DATE '2026-03-13' AND DATE '2026-03-20'
UNION ALL
SELECT 'month', DATE '2026-03-01', id, dt FROM trade_order_lines WHERE dt BETWEEN DATE '2026-03-01' AND DATE '2026-03-20'
"""

PLATFORM_TOTALS_SQL = f"""
WITH v1 AS ({ORDER_LINES_V1_SQL.replace('FROM l LEFT JOIN o', 'FROM l JOIN o')})
SELECT count(DISTINCT order_id) AS orders, CAST(coalesce(sum(list_amount), 0) AS DECIMAL(38,2)) AS amount,
       count(DISTINCT order_id) FILTER (WHERE paid = 2) AS paid_orders,
       coalesce(CAST(sum(list_amount) FILTER (WHERE paid = 2) AS DOUBLE)
                / nullif(count(DISTINCT buyer_id) FILTER (WHERE paid = 2), 0), 0.0) AS spend_per_buyer
FROM v1
"""

TOP_SHOPS_SQL = f"""
WITH v1 AS ({ORDER_LINES_V1_SQL}),
per AS (SELECT shop_id, sum(list_amount) AS revenue FROM v1 WHERE settled GROUP BY shop_id)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, shop_id) AS INTEGER) AS rank, shop_id,
                      CAST(revenue AS DECIMAL(38,2)) AS revenue FROM per) WHERE rank <= 10
"""

SHOP_REFUND_EXPOSURE_SQL = f"""
WITH r AS ({current('refund_requests', 'id')}),
     v1 AS ({ORDER_LINES_V1_SQL}),
     rs AS (SELECT shop_id,
                   CAST(coalesce(sum(refund_total_money) FILTER (WHERE refund_status BETWEEN 1 AND 4), 0) AS DECIMAL(38,2)) AS pending_amount,
                   CAST(coalesce(sum(refund_total_money) FILTER (WHERE refund_status = 6), 0) AS DECIMAL(38,2)) AS refunded_amount,
                   count(DISTINCT id) FILTER (WHERE refund_status = 6) AS successes
            FROM r GROUP BY shop_id),
     s AS (SELECT shop_id, sum(list_amount) FILTER (WHERE settled) AS settled_revenue,
                  count(DISTINCT order_id) FILTER (WHERE paid = 2) AS paid_orders FROM v1 GROUP BY shop_id)
SELECT rs.shop_id, CAST(coalesce(s.settled_revenue, 0) AS DECIMAL(38,2)) AS settled_revenue, pending_amount,
       refunded_amount, successes,
       CASE WHEN coalesce(s.paid_orders, 0) = 0 THEN 0.0
            ELSE CAST((CAST(successes AS HUGEINT) * 20000 + s.paid_orders) // (2 * s.paid_orders) AS DOUBLE) / 10000 END
         AS success_per_paid_order
FROM rs LEFT JOIN s ON rs.shop_id = s.shop_id
"""

ITEMS_BY_CATEGORY_LEVEL_SQL = f"""
WITH i AS ({CURRENT_ITEMS}), p AS ({CATEGORY_PATHS_SQL}),
j AS (SELECT i.item_id, p.leaf_cid, p.mid_cid, p.top_cid FROM i LEFT JOIN p ON i.cid = p.leaf_cid)
SELECT 3 AS level, leaf_cid AS cid, count(DISTINCT item_id) AS items FROM j WHERE leaf_cid IS NOT NULL GROUP BY leaf_cid
UNION ALL
SELECT 2, mid_cid, count(DISTINCT item_id) FROM j WHERE mid_cid IS NOT NULL GROUP BY mid_cid
UNION ALL
SELECT 1, top_cid, count(DISTINCT item_id) FROM j WHERE top_cid IS NOT NULL GROUP BY top_cid
"""

SHOP_ASSORTMENT_SQL = f"""
WITH i AS ({CURRENT_ITEMS}), v1 AS ({ORDER_LINES_V1_SQL}),
a AS (SELECT shop_id, count(DISTINCT item_id) AS items, count(DISTINCT item_id) FILTER (WHERE status = 4) AS listed_items
      FROM i GROUP BY shop_id),
b AS (SELECT shop_id, count(DISTINCT sku_id) AS paid_skus FROM v1 WHERE paid = 2 GROUP BY shop_id)
SELECT coalesce(a.shop_id, b.shop_id) AS shop_id, coalesce(items, 0) AS items, coalesce(listed_items, 0) AS listed_items,
       coalesce(paid_skus, 0) AS paid_skus
FROM a FULL JOIN b ON a.shop_id = b.shop_id
"""

SHOPS_BY_CATEGORY_SQL = f"""
WITH i AS ({CURRENT_ITEMS}), p AS ({CATEGORY_PATHS_SQL})
SELECT p.top_cid, max(p.top_name) AS top_name, count(*) AS shop_item_rows, count(DISTINCT i.shop_id) AS shops
FROM i LEFT JOIN p ON i.cid = p.leaf_cid
WHERE i.shop_id IN (SELECT shop_id FROM shop_profiles)
GROUP BY p.top_cid
"""

SHOP_CATEGORY_CENSUS_SQL = f"""
WITH i AS ({CURRENT_ITEMS}), p AS ({CATEGORY_PATHS_SQL})
SELECT i.shop_id, count(DISTINCT p.top_cid) AS top_categories, count(DISTINCT p.mid_cid) AS mid_categories,
       count(p.leaf_cid) AS leaf_rows
FROM i LEFT JOIN p ON i.cid = p.leaf_cid GROUP BY i.shop_id
"""

CATEGORY_CENSUS_SQL = """
SELECT count(DISTINCT cid) FILTER (WHERE level = 1) AS level_1, count(DISTINCT cid) FILTER (WHERE level = 2) AS level_2,
       count(DISTINCT cid) FILTER (WHERE level = 3) AS level_3
FROM goods_categories
"""

ORDERS_BY_INDUSTRY_SQL = f"""
WITH o AS ({CHILD_ORDERS})
SELECT o.shop_id, s.shop_name, s.industry_name, count(DISTINCT o.order_id) AS paid_orders
FROM o LEFT JOIN shop_profiles s ON s.shop_id = o.shop_id WHERE o.paid = 2
GROUP BY o.shop_id, s.shop_name, s.industry_name
"""

PAYMENTS_BY_SOURCE_SQL = f"""
WITH o AS ({CHILD_ORDERS}),
per AS (SELECT order_source, count(DISTINCT order_id) AS paid_orders FROM o WHERE paid = 2 GROUP BY order_source)
SELECT order_source, paid_orders,
       CAST((CAST(paid_orders AS HUGEINT) * 20000 + sum(paid_orders) OVER ()) // (2 * sum(paid_orders) OVER ()) AS DOUBLE)
         / 10000 AS share
FROM per
"""

PRODUCT_CATALOG_SALES_SQL = f"""
WITH i AS ({CURRENT_ITEMS}), p AS ({CATEGORY_PATHS_SQL}),
     l AS ({CURRENT_LINES}), o AS ({current('trade_orders', 'order_id')}),
     s AS (SELECT l.item_id, count(*) AS settled_lines, sum(l.num) AS settled_qty,
                  sum(CAST(round(coalesce(l.num, 0) * coalesce(l.item_original_price, 0), 2) AS DECIMAL(18,2))) AS settled_amount,
                  count(DISTINCT o.buyer_id) AS buyers
           FROM l JOIN o ON l.order_id = o.order_id WHERE o.paid = 2 AND o.refund = 0 GROUP BY l.item_id)
SELECT i.item_id, i.shop_id, i.item_name, i.status, p.path AS category_path,
       coalesce(s.settled_lines, 0) AS settled_lines, CAST(coalesce(s.settled_qty, 0) AS DECIMAL(38,8)) AS settled_qty,
       CAST(coalesce(s.settled_amount, 0) AS DECIMAL(38,2)) AS settled_amount,
       CASE WHEN coalesce(s.buyers, 0) = 0 THEN 0.0
            ELSE CAST((CAST(s.settled_amount * 100 AS HUGEINT) * 2 + s.buyers) // (2 * s.buyers) AS DOUBLE) / 100 END
         AS spend_per_buyer
FROM i LEFT JOIN p ON i.cid = p.leaf_cid LEFT JOIN s ON s.item_id = i.item_id
"""


PAYLOADS_SQL = """
SELECT p AS payload,
       json_extract_string(p, '$.timeIn') AS timeIn, json_extract_string(p, '$.shopId') AS shopId,
       json_extract_string(p, '$.ip') AS ip, json_extract_string(p, '$.loginToken') AS loginToken,
       json_extract_string(p, '$.skuId') AS skuId, json_extract_string(p, '$.itemId') AS itemId,
       json_extract_string(p, '$.event') AS event, json_extract_string(p, '$.userId') AS userId,
       json_extract_string(p, '$.title') AS title
FROM (SELECT trim(split_part(line, 'track:', 2)) AS p FROM (SELECT DISTINCT line FROM click_log WHERE contains(line, 'track:')))
WHERE json_valid(p) AND json_type(p) = 'OBJECT'
"""

IP_NUMBER_SQL = """CASE WHEN regexp_full_match({ip}, '(\\d{{1,3}})\\.(\\d{{1,3}})\\.(\\d{{1,3}})\\.(\\d{{1,3}})')
  AND CAST(split_part({ip}, '.', 1) AS BIGINT) <= 255 AND CAST(split_part({ip}, '.', 2) AS BIGINT) <= 255
  AND CAST(split_part({ip}, '.', 3) AS BIGINT) <= 255 AND CAST(split_part({ip}, '.', 4) AS BIGINT) <= 255
  THEN CAST(split_part({ip}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({ip}, '.', 2) AS BIGINT) * 65536
     + CAST(split_part({ip}, '.', 3) AS BIGINT) * 256 + CAST(split_part({ip}, '.', 4) AS BIGINT) END"""


def region_sql(loc: str) -> tuple[str, str]:
    """Province and city SQL for a location text."""
    ps, pc = f"strpos({loc}, '省')", f"strpos({loc}, '市')"
    by_s, by_c = f"({ps} > 0 AND {ps} < length({loc}))", f"({pc} > 0 AND {pc} < length({loc}))"
    prov = (f"CASE WHEN {by_s} THEN substr({loc}, 1, {ps}) WHEN {by_c} THEN substr({loc}, 1, {pc}) "
            f"ELSE split_part({loc}, '市', 1) END")
    city = f"CASE WHEN {by_s} THEN substr({loc}, {ps} + 1) WHEN {by_c} THEN substr({loc}, {pc} + 1) ELSE '' END"
    return prov, city


_PROV, _CITY = region_sql("coalesce(r.location, 'unknown')")

CLICK_FACT_SQL = f"""
WITH p AS ({PAYLOADS_SQL}),
k AS (
  SELECT *, {IP_NUMBER_SQL.format(ip='ip')} AS ipn FROM p
  WHERE NOT (event IS NULL OR trim(event) = '' OR event = 'null')
    AND regexp_full_match(coalesce(trim(shopId), ''), '[0-9]+')
    AND NOT ((loginToken IS NULL OR trim(loginToken) = '') AND (ip IS NULL OR trim(ip) = '')))
SELECT CAST(trim(shopId) AS BIGINT) AS shop_id,
       CASE WHEN trim(coalesce(loginToken, '')) <> '' THEN coalesce(loginToken, '') ELSE ip END AS visitor,
       coalesce(loginToken, '') AS login_token, ip, userId AS user_id,
       TRY_CAST(trim(skuId) AS BIGINT) AS sku_id, TRY_CAST(trim(itemId) AS BIGINT) AS item_id, event,
       CASE WHEN len(string_split(event, '_')) >= 2 THEN string_split(event, '_')[2] END AS source,
       CASE WHEN len(string_split(event, '_')) >= 3 THEN string_split(event, '_')[3] END AS page_type,
       epoch_ms(TRY_CAST(timeIn AS BIGINT)) AS time_in, CAST(epoch_ms(TRY_CAST(timeIn AS BIGINT)) AS DATE) AS day,
       {_PROV} AS province, {_CITY} AS city
FROM k LEFT JOIN ip_ranges r ON k.ipn BETWEEN r.ip_start AND r.ip_end
"""

GEOLOCATE_IPS_SQL = f"""
WITH ips AS (SELECT DISTINCT ip, {IP_NUMBER_SQL.format(ip='ip')} AS ip_number FROM ({PAYLOADS_SQL}) WHERE ip IS NOT NULL)
SELECT ip, ip_number, coalesce(r.location, 'unknown') AS location, {_PROV} AS province, {_CITY} AS city
FROM ips LEFT JOIN ip_ranges r ON ips.ip_number BETWEEN r.ip_start AND r.ip_end
"""

VISITOR_LAST_EVENT_SQL = f"""
WITH c AS ({CLICK_FACT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY shop_id, visitor, sku_id ORDER BY time_in DESC NULLS LAST, event) AS rn,
             count(*) OVER (PARTITION BY shop_id, visitor, sku_id) AS clicks
      FROM c WHERE sku_id IS NOT NULL)
SELECT shop_id, visitor, sku_id, time_in AS last_time, event AS last_event, page_type AS last_page_type, clicks
FROM r WHERE rn = 1
"""

VISIT_SUMMARY_SQL = f"""
WITH c AS ({CLICK_FACT_SQL}),
v AS (SELECT day, shop_id, login_token, ip, user_id, sku_id, source, count(*) AS pv,
             coalesce(CAST(epoch_us(max(time_in)) - epoch_us(min(time_in)) AS DOUBLE) / 1e6, 0.0) AS dwell_seconds
      FROM c GROUP BY ALL),
g AS (SELECT day, shop_id, sku_id, count(DISTINCT login_token) AS n FROM c
      WHERE page_type = 'goods' AND trim(login_token) <> '' GROUP BY ALL)
SELECT v.day, v.shop_id, v.login_token, v.ip, v.user_id, v.sku_id, v.source, v.pv, v.dwell_seconds,
       CASE WHEN v.pv = 1 THEN 1 ELSE 0 END AS one_view, coalesce(g.n, 0) AS sku_login_visitors
FROM v LEFT JOIN g ON g.day = v.day AND g.shop_id = v.shop_id AND g.sku_id = v.sku_id
"""

OF_WIDE_SQL = f"""
WITH o AS ({CHILD_ORDERS}),
     l AS ({CURRENT_LINES}),
     r AS (SELECT DISTINCT order_id FROM ({current('refund_requests', 'id')}) WHERE refund_status = 6)
SELECT o.order_id, l.id AS line_id, o.shop_id, coalesce(o.buyer_id, o.buyer_shop_id) AS buyer_id,
       CASE WHEN o.order_type IS NULL THEN NULL WHEN o.order_type = 1 THEN 'TC' WHEN o.order_type = 11 THEN 'TG'
            ELSE 'TB' END AS channel,
       CASE WHEN o.order_type IN (6, 8) THEN 'PO' END AS po_flag, o.paid,
       CASE WHEN r.order_id IS NOT NULL THEN 6 ELSE 0 END AS refund_flag,
       l.sku_id, l.num, l.payment_price,
       CAST(round(l.num * l.payment_price, 2) AS DECIMAL(18,2)) AS amount,
       CAST(round((l.item_original_price - l.cost_price) * l.num, 2) AS DECIMAL(18,2)) AS income,
       {utc_date('o.create_time')} AS order_day, o.group_leader_shop_id, o.group_purchase_commission,
       o.freight_money,
       l.id = min(l.id) OVER (PARTITION BY o.order_id) AS first_line
FROM o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id
"""


def sales_rows_sql(tg_under_leader: bool, commission_needs_payment: bool) -> str:
    tg_shop = "group_leader_shop_id" if tg_under_leader else "shop_id"
    paid_cond = "paid = 2 AND " if commission_needs_payment else ""
    return f"""
WITH f AS ({OF_WIDE_SQL}),
sf AS ({SHIPMENT_FACT_SQL}),
base AS (SELECT * FROM f WHERE line_id IS NOT NULL)
SELECT order_day AS day, 'ALL' AS tag, shop_id, buyer_id, sku_id, order_id, paid,
       coalesce(paid = 2 AND refund_flag = 0, false) AS is_settled, po_flag, CAST(num AS DECIMAL(24,8)) AS qty, amount,
       income, payment_price AS price FROM base
UNION ALL
SELECT order_day, 'TC', shop_id, buyer_id, sku_id, order_id, paid, coalesce(paid = 2 AND refund_flag = 0, false), po_flag,
       CAST(num AS DECIMAL(24,8)), amount, income, payment_price FROM base WHERE channel = 'TC'
UNION ALL
SELECT order_day, 'TG', {tg_shop}, buyer_id, sku_id, order_id, paid, coalesce(paid = 2 AND refund_flag = 0, false),
       po_flag, CAST(num AS DECIMAL(24,8)), amount,
       CASE WHEN {paid_cond}first_line THEN group_purchase_commission END, payment_price FROM base WHERE channel = 'TG'
UNION ALL
SELECT ship_day, 'TB', shop_id, buyer_shop_id, sku_id, order_id, 2, coalesce(bill_type NOT IN (9, 10), true), NULL,
       CAST(qty AS DECIMAL(24,8)), amount, CAST(round((price - cost_price) * qty, 2) AS DECIMAL(18,2)), price FROM sf
"""


_SALES_MEASURES = """count(*) AS lines, CAST(coalesce(sum(qty), 0) AS DECIMAL(38,8)) AS qty,
       CAST(coalesce(sum(qty) FILTER (WHERE is_settled), 0) AS DECIMAL(38,8)) AS settled_qty,
       CAST(coalesce(sum(amount) FILTER (WHERE paid = 2), 0) AS DECIMAL(38,2)) AS paid_amount,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(sum(income), 0) AS DECIMAL(38,2)) AS income"""

DEAL_SUMMARY_SQL = f"""
WITH s AS ({sales_rows_sql(True, True)})
SELECT day, tag, shop_id, buyer_id, sku_id, order_id, paid, is_settled, po_flag, {_SALES_MEASURES}
FROM s GROUP BY day, tag, shop_id, buyer_id, sku_id, order_id, paid, is_settled, po_flag
"""

SKU_SUMMARY_SQL = f"""
WITH s AS ({sales_rows_sql(False, False)})
SELECT day, tag, shop_id, sku_id, {_SALES_MEASURES}, CAST(max(price) AS DECIMAL(12,2)) AS max_payment_price
FROM s GROUP BY day, tag, shop_id, sku_id
"""

ORDER_SUMMARY_SQL = f"""
WITH f AS ({OF_WIDE_SQL})
SELECT order_id, any_value(shop_id) AS shop_id, any_value(buyer_id) AS buyer_id, any_value(paid) AS paid,
       any_value(refund_flag) AS refund_flag, any_value(order_day) AS order_day, count(line_id) AS lines,
       CAST(coalesce(sum(num), 0) AS DECIMAL(38,8)) AS qty, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(sum(income), 0) AS DECIMAL(38,2)) AS income,
       CAST(coalesce(sum(num) FILTER (WHERE paid = 2 AND refund_flag = 0), 0) AS DECIMAL(38,8)) AS settled_qty,
       CAST(coalesce(sum(amount) FILTER (WHERE paid = 2 AND refund_flag = 0), 0) AS DECIMAL(38,2)) AS settled_amount,
       count(line_id) FILTER (WHERE paid = 2 AND refund_flag = 0) AS settled_lines
FROM f WHERE channel = 'TC' GROUP BY order_id
"""

FREIGHT_SUMMARY_SQL = f"""
WITH f AS (SELECT *, CASE WHEN first_line THEN coalesce(freight_money, 0) ELSE 0 END AS fr,
                  coalesce(paid = 2 AND refund_flag = 0, false) AS st
           FROM ({OF_WIDE_SQL}) WHERE line_id IS NOT NULL),
t AS (SELECT order_day, 'ALL' AS tag, shop_id, sku_id, fr, st FROM f
      UNION ALL SELECT order_day, channel, shop_id, sku_id, fr, st FROM f WHERE channel IS NOT NULL)
SELECT order_day, tag, shop_id, sku_id, CAST(sum(fr) AS DECIMAL(38,2)) AS freight,
       CAST(coalesce(sum(fr) FILTER (WHERE st), 0) AS DECIMAL(38,2)) AS settled_freight
FROM t GROUP BY ALL
"""

REFUND_SUMMARY_SQL = f"""
WITH r AS ({REFUND_FACT_SQL}),
t AS (SELECT refund_day, 'ALL' AS tag, shop_id, refund_reason, sku_id, refund_id, refund_status, refund_amount FROM r
      UNION ALL SELECT refund_day, channel, shop_id, refund_reason, sku_id, refund_id, refund_status, refund_amount
                FROM r WHERE channel IN ('TC', 'TB')
      UNION ALL SELECT refund_day, 'TG', group_leader_shop_id, refund_reason, sku_id, refund_id, refund_status, refund_amount
                FROM r WHERE channel = 'TG')
SELECT refund_day, tag, shop_id, refund_reason, sku_id, count(DISTINCT refund_id) AS requests,
       count(DISTINCT refund_id) FILTER (WHERE refund_status = 6) AS successes,
       CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(38,2)) AS requested_amount,
       CAST(coalesce(sum(refund_amount) FILTER (WHERE refund_status = 6), 0) AS DECIMAL(38,2)) AS refunded_amount
FROM t GROUP BY ALL
"""

BUYER_TRAJECTORY_SQL = f"""
WITH o AS (SELECT shop_id, buyer_id, {utc_date('create_time')} AS day, order_id, paid,
                  CASE WHEN order_type IS NULL THEN NULL WHEN order_type = 1 THEN 'TC' WHEN order_type = 11 THEN 'TG'
                       ELSE 'TB' END AS channel
           FROM ({CHILD_ORDERS}) WHERE buyer_id IS NOT NULL),
d AS (SELECT DISTINCT shop_id, buyer_id, day FROM o),
ranked AS (SELECT *, row_number() OVER (PARTITION BY shop_id, buyer_id ORDER BY day DESC) AS rk FROM d),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shop_id, buyer_id
                                                       ORDER BY day, CASE WHEN paid = 2 THEN 0 ELSE 1 END, order_id) AS rn
                          FROM o) WHERE rn = 1)
SELECT f.shop_id, f.buyer_id, f.day AS first_day, r2.day AS last_day, r1.day AS final_day,
       f.channel AS first_channel, f.paid AS first_paid
FROM firsts f
JOIN ranked r1 ON r1.shop_id = f.shop_id AND r1.buyer_id = f.buyer_id AND r1.rk = 1
LEFT JOIN ranked r2 ON r2.shop_id = f.shop_id AND r2.buyer_id = f.buyer_id AND r2.rk = 2
"""


V1_WIDE_SQL = f"""
WITH o AS ({current('trade_orders', 'order_id')}),
     l AS ({CURRENT_LINES})
SELECT l.id AS line_id, l.order_id, l.shop_id, o.buyer_id, o.buyer_shop_id, l.sku_id, l.cid, l.item_name, l.num,
       o.order_source, l.cost_price,
       CAST(round(coalesce(l.num, 0) * coalesce(l.item_original_price, 0), 2) AS DECIMAL(18,2)) AS list_amount,
       CAST(round(round(coalesce(l.num, 0) * coalesce(l.item_original_price, 0), 2)
                  - coalesce(l.cost_price, 0) * coalesce(l.num, 0), 2) AS DECIMAL(18,2)) AS profit,
       CASE WHEN o.order_type = 1 THEN 'TC' ELSE 'TB' END AS channel,
       CASE WHEN o.order_type IN (6, 8) THEN 'PO' END AS po_type,
       o.paid, o.refund, coalesce(o.paid = 2 AND o.refund = 0, false) AS settled,
       {utc_date('l.create_time')} AS order_day
FROM l LEFT JOIN o ON l.order_id = o.order_id
"""

WINDOW = "BETWEEN DATE '2026-03-13' AND DATE '2026-03-20'"

TOP_CUSTOMERS_SQL = f"""
WITH v AS (SELECT * FROM ({V1_WIDE_SQL}) WHERE settled AND po_type IS NULL AND order_day {WINDOW} AND buyer_id IS NOT NULL),
t AS (SELECT shop_id, channel AS tag, buyer_id, list_amount, profit FROM v
      UNION ALL SELECT shop_id, 'all', buyer_id, list_amount, profit FROM v),
a AS (SELECT shop_id, tag, buyer_id, CAST(sum(list_amount) AS DECIMAL(38,2)) AS amount,
             CAST(sum(profit) AS DECIMAL(38,2)) AS profit FROM t GROUP BY ALL)
SELECT shop_id, tag, rank, buyer_id, amount, profit FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY shop_id, tag ORDER BY amount DESC, buyer_id) AS INTEGER) AS rank FROM a)
WHERE rank <= 10
"""

PRODUCT_OVERVIEW_SQL = f"""
WITH i AS ({CURRENT_ITEMS}),
inv AS (SELECT shop_id, count(DISTINCT item_id) FILTER (WHERE status = 4) AS listed_items FROM i GROUP BY shop_id),
v AS (SELECT * FROM ({V1_WIDE_SQL}) WHERE po_type IS NULL AND order_day {WINDOW}),
s AS (SELECT shop_id, count(DISTINCT sku_id) FILTER (WHERE paid = 2) AS paid_skus,
             count(DISTINCT buyer_id) FILTER (WHERE paid = 2) AS buyers,
             count(DISTINCT order_id) FILTER (WHERE paid = 2) AS orders,
             sum(num) FILTER (WHERE paid = 2) AS qty, sum(num) FILTER (WHERE settled) AS settled_qty,
             sum(list_amount) FILTER (WHERE settled) AS settled_amount
      FROM v GROUP BY shop_id)
SELECT inv.shop_id, inv.listed_items, coalesce(paid_skus, 0) AS paid_skus, coalesce(buyers, 0) AS buyers,
       coalesce(orders, 0) AS orders, CAST(coalesce(qty, 0) AS DECIMAL(38,8)) AS qty,
       CAST(coalesce(settled_qty, 0) AS DECIMAL(38,8)) AS settled_qty,
       CAST(coalesce(settled_amount, 0) AS DECIMAL(38,2)) AS settled_amount
FROM inv LEFT JOIN s ON inv.shop_id = s.shop_id
"""

PURCHASE_REPORT_SQL = f"""
WITH v AS (SELECT * FROM ({V1_WIDE_SQL}) WHERE po_type = 'PO' AND order_day {WINDOW} AND buyer_shop_id IS NOT NULL),
k AS (SELECT buyer_shop_id, 1 AS kind, sku_id AS dim_id, num, list_amount FROM v
      UNION ALL SELECT buyer_shop_id, 2, shop_id, num, list_amount FROM v WHERE sku_id IS NOT NULL
      UNION ALL SELECT buyer_shop_id, 3, cid, num, list_amount FROM v)
SELECT buyer_shop_id, kind, dim_id, CAST(sum(num) AS DECIMAL(38,8)) AS qty, CAST(sum(list_amount) AS DECIMAL(38,2)) AS amount
FROM k GROUP BY ALL
"""

CUSTOMER_REPORT_SQL = f"""
WITH v AS ({V1_WIDE_SQL}),
first AS (SELECT shop_id, buyer_id, min(order_day) AS fd FROM v
          WHERE buyer_id IS NOT NULL AND order_day <= DATE '2026-03-20' GROUP BY ALL),
r AS (SELECT v.*, coalesce(f.fd {WINDOW}, false) AS is_new FROM v JOIN first f USING (shop_id, buyer_id)
      WHERE po_type IS NULL AND paid = 2 AND order_day {WINDOW}),
t AS (SELECT *, channel AS tag FROM r UNION ALL SELECT *, 'all' FROM r),
a AS (SELECT shop_id, tag, count(DISTINCT buyer_id) AS buyers,
             count(DISTINCT buyer_id) FILTER (WHERE is_new) AS new_buyers,
             count(DISTINCT buyer_id) FILTER (WHERE NOT is_new) AS returning_buyers,
             CAST(coalesce(sum(list_amount) FILTER (WHERE settled AND is_new), 0) AS DECIMAL(38,2)) AS new_settled_amount,
             CAST(coalesce(sum(list_amount) FILTER (WHERE settled AND NOT is_new), 0) AS DECIMAL(38,2)) AS other_settled_amount,
             coalesce(sum(list_amount) FILTER (WHERE settled), 0) AS sa,
             count(DISTINCT buyer_id) FILTER (WHERE settled) AS sb
      FROM t GROUP BY ALL)
SELECT shop_id, tag, buyers, new_buyers, returning_buyers,
       CASE WHEN buyers = 0 THEN 0.0 ELSE CAST((CAST(new_buyers AS HUGEINT) * 20000 + buyers) // (2 * buyers) AS DOUBLE) / 10000 END AS new_share,
       CASE WHEN buyers = 0 THEN 0.0 ELSE CAST((CAST(returning_buyers AS HUGEINT) * 20000 + buyers) // (2 * buyers) AS DOUBLE) / 10000 END AS returning_share,
       new_settled_amount, other_settled_amount,
       CASE WHEN sb = 0 THEN 0.0 ELSE CAST((CAST(sa * 100 AS HUGEINT) * 200 + sb) // (2 * sb) AS DOUBLE) / 10000 END AS spend_per_buyer
FROM a
"""

REFUND_REASONS_SQL = f"""
WITH r AS (SELECT * FROM ({REFUND_FACT_SQL}) WHERE refund_day {WINDOW}),
t AS (SELECT *, CASE WHEN channel = 'TC' THEN 'TC' ELSE 'TB' END AS tag FROM r UNION ALL SELECT *, 'all' FROM r),
a AS (SELECT shop_id, tag, refund_reason, count(DISTINCT refund_id) AS requests,
             count(DISTINCT refund_id) FILTER (WHERE refund_status = 6) AS successes,
             CAST(coalesce(sum(refund_amount) FILTER (WHERE refund_status = 6), 0) AS DECIMAL(38,2)) AS refunded_amount,
             coalesce(sum(refund_amount), 0) AS requested
      FROM t GROUP BY ALL),
w AS (SELECT *, sum(requests) OVER (PARTITION BY shop_id, tag) AS tr, sum(requested) OVER (PARTITION BY shop_id, tag) AS ta FROM a)
SELECT shop_id, tag, refund_reason, requests, successes, refunded_amount,
       CASE WHEN tr = 0 THEN 0.0 ELSE CAST((CAST(successes AS HUGEINT) * 200 + tr) // (2 * tr) AS DOUBLE) / 100 END AS success_share,
       {half_up_share('refunded_amount', 'ta', 2)} AS amount_share
FROM w
"""

SKU_TRAFFIC_SQL = f"""
WITH c AS (SELECT * FROM ({CLICK_FACT_SQL}) WHERE sku_id IS NOT NULL AND day {WINDOW}),
t AS (SELECT *, source AS src FROM c UNION ALL SELECT *, 'all' FROM c),
v AS (SELECT shop_id, sku_id, src, visitor, count(*) AS views,
             coalesce(CAST(epoch_us(max(time_in) FILTER (WHERE page_type = 'goods'))
                           - epoch_us(min(time_in) FILTER (WHERE page_type = 'goods')) AS DOUBLE) / 1e6, 0.0) AS gd,
             coalesce(max(time_in) FILTER (WHERE page_type = 'goods') = max(time_in), false) AS ex
      FROM t GROUP BY ALL)
SELECT shop_id, sku_id, src AS source, sum(views) AS pv, count(*) AS uv,
       sum(gd) / count(*) AS dwell_per_uv, CAST(sum(CASE WHEN ex THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS exit_rate
FROM v GROUP BY ALL
"""

TRAFFIC_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({CLICK_FACT_SQL}) WHERE day {WINDOW}),
t AS (SELECT *, source AS st FROM c UNION ALL SELECT *, 'all' FROM c),
v AS (SELECT shop_id, st, visitor, count(*) AS views,
             coalesce(CAST(epoch_us(max(time_in)) - epoch_us(min(time_in)) AS DOUBLE) / 1e6, 0.0) AS dwell
      FROM t GROUP BY ALL),
a AS (SELECT shop_id, st, sum(views) AS pv, count(*) AS uv, sum(CASE WHEN views = 1 THEN 1 ELSE 0 END) AS one,
             sum(dwell) AS dw FROM v GROUP BY ALL),
u AS (SELECT shop_id, st, count(DISTINCT user_id) AS nu FROM t WHERE NOT (user_id IS NULL OR trim(user_id) = '') GROUP BY ALL),
s AS (SELECT * FROM ({V1_WIDE_SQL}) WHERE settled AND po_type IS NULL AND order_day {WINDOW}),
b AS (SELECT shop_id, st, count(DISTINCT buyer_id) AS nb FROM
        (SELECT shop_id, order_source AS st, buyer_id FROM s UNION ALL SELECT shop_id, 'all', buyer_id FROM s) GROUP BY ALL)
SELECT a.shop_id, a.st AS source, a.pv, a.uv, coalesce(u.nu, 0) AS new_user,
       CAST(a.one AS DOUBLE) / a.uv AS bounce_rate, a.dw / a.uv AS dwell_per_uv, CAST(a.pv AS DOUBLE) / a.uv AS pv_per_uv,
       CAST(coalesce(b.nb, 0) AS DOUBLE) / a.uv AS buyer_conversion
FROM a LEFT JOIN u ON u.shop_id = a.shop_id AND u.st = a.st LEFT JOIN b ON b.shop_id = a.shop_id AND b.st = a.st
"""

SKU_REPORT_SQL = f"""
WITH v AS (SELECT * FROM ({V1_WIDE_SQL}) WHERE po_type IS NULL AND order_day {WINDOW}),
t AS (SELECT *, order_source AS src FROM v UNION ALL SELECT *, 'all' FROM v),
a AS (SELECT shop_id, sku_id, src, CAST(coalesce(sum(num) FILTER (WHERE paid = 2), 0) AS DECIMAL(38,8)) AS paid_qty,
             CAST(coalesce(sum(list_amount) FILTER (WHERE paid = 2), 0) AS DECIMAL(38,2)) AS paid_amount,
             count(DISTINCT buyer_id) FILTER (WHERE paid = 2) AS paid_buyers, count(DISTINCT buyer_id) AS ordering_buyers
      FROM t GROUP BY ALL),
tr AS ({SKU_TRAFFIC_SQL})
SELECT a.shop_id, a.sku_id, a.src AS source, paid_qty, paid_amount, paid_buyers, ordering_buyers,
       coalesce(tr.pv, 0) AS pv, coalesce(tr.uv, 0) AS uv,
       CASE WHEN coalesce(tr.uv, 0) = 0 THEN 0.0 ELSE CAST(paid_amount AS DOUBLE) / tr.uv END AS amount_per_uv,
       CASE WHEN coalesce(tr.uv, 0) = 0 THEN 0.0 ELSE CAST(paid_buyers AS DOUBLE) / tr.uv END AS paying_buyers_per_uv
FROM a LEFT JOIN tr ON tr.shop_id = a.shop_id AND tr.sku_id = a.sku_id AND tr.source = a.src
"""


RANGE = "BETWEEN DATE '2026-03-05' AND DATE '2026-03-25'"
VISITOR = "CASE WHEN trim(coalesce(login_token, '')) <> '' THEN login_token ELSE ip END"


def _with_summaries(body: str) -> str:
    return (
        f"WITH ds AS ({DEAL_SUMMARY_SQL}), rs AS ({REFUND_SUMMARY_SQL}), vs AS ({VISIT_SUMMARY_SQL}),\n"
        f"ss AS ({SKU_SUMMARY_SQL}), fs AS ({FREIGHT_SUMMARY_SQL}), bt AS ({BUYER_TRAJECTORY_SQL})\n{body}"
    )


OVERVIEW_SQL = _with_summaries(f"""
, d AS (SELECT * FROM ds WHERE tag = 'ALL' AND day {RANGE}),
s AS (SELECT shop_id, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, sum(lines) AS lines,
             count(DISTINCT buyer_id) FILTER (WHERE paid = 2) AS buyers, CAST(sum(income) AS DECIMAL(38,2)) AS income
      FROM d GROUP BY shop_id),
n AS (SELECT p.shop_id, count(*) AS new_buyers FROM (SELECT DISTINCT shop_id, buyer_id FROM d WHERE paid = 2 AND buyer_id IS NOT NULL) p
      JOIN bt ON bt.shop_id = p.shop_id AND bt.buyer_id = p.buyer_id WHERE bt.first_day {RANGE} GROUP BY p.shop_id),
v AS (SELECT shop_id, count(DISTINCT {VISITOR}) AS uv, sum(pv) AS pv FROM vs WHERE day {RANGE} GROUP BY shop_id),
r AS (SELECT shop_id, CAST(sum(refunded_amount) AS DECIMAL(38,2)) AS refunded_amount FROM rs
      WHERE tag = 'ALL' AND refund_day {RANGE} GROUP BY shop_id),
k AS (SELECT shop_id FROM s UNION SELECT shop_id FROM v UNION SELECT shop_id FROM n UNION SELECT shop_id FROM r)
SELECT k.shop_id, CAST(coalesce(s.amount, 0) AS DECIMAL(38,2)) AS amount, coalesce(s.lines, 0) AS lines,
       coalesce(s.buyers, 0) AS buyers, CAST(coalesce(s.income, 0) AS DECIMAL(38,2)) AS income, coalesce(v.uv, 0) AS uv,
       coalesce(v.pv, 0) AS pv, coalesce(n.new_buyers, 0) AS new_buyers,
       CAST(coalesce(r.refunded_amount, 0) AS DECIMAL(38,2)) AS refunded_amount
FROM k LEFT JOIN s USING (shop_id) LEFT JOIN v USING (shop_id) LEFT JOIN n USING (shop_id) LEFT JOIN r USING (shop_id)
""")

TRADE_SUMMARY_SQL = _with_summaries(f"""
, d AS (SELECT shop_id, day, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, CAST(sum(income) AS DECIMAL(38,2)) AS income,
               sum(lines) AS lines,
               coalesce(CAST(sum(paid_amount) AS DOUBLE) / nullif(count(DISTINCT buyer_id), 0), 0.0) AS paid_per_buyer
        FROM ds WHERE tag = 'ALL' AND day {RANGE} GROUP BY ALL),
r AS (SELECT shop_id, refund_day AS day, sum(refunded_amount) AS refunded_amount FROM rs
      WHERE tag = 'ALL' AND refund_day {RANGE} GROUP BY ALL),
f AS (SELECT shop_id, order_day AS day, sum(freight) AS freight FROM fs WHERE tag = 'ALL' AND order_day {RANGE} GROUP BY ALL),
k AS (SELECT shop_id, day FROM d UNION SELECT shop_id, day FROM r UNION SELECT shop_id, day FROM f)
SELECT k.shop_id, k.day, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount, CAST(coalesce(income, 0) AS DECIMAL(38,2)) AS income,
       coalesce(lines, 0) AS lines, coalesce(paid_per_buyer, 0.0) AS paid_per_buyer,
       CAST(coalesce(refunded_amount, 0) AS DECIMAL(38,2)) AS refunded_amount, CAST(coalesce(freight, 0) AS DECIMAL(38,2)) AS freight
FROM k LEFT JOIN d USING (shop_id, day) LEFT JOIN r USING (shop_id, day) LEFT JOIN f USING (shop_id, day)
""")

REFUND_SHARE_SQL = _with_summaries(f"""
SELECT shop_id, CAST(sum(refunded_amount) AS DECIMAL(38,2)) AS refunded_amount,
       CAST(sum(requested_amount) AS DECIMAL(38,2)) AS requested_amount,
       coalesce(CAST(sum(refunded_amount) AS DOUBLE) / nullif(CAST(sum(requested_amount) AS DOUBLE), 0), 0.0) AS share
FROM rs WHERE tag = 'ALL' AND refund_day {RANGE} GROUP BY shop_id
""")

INCOME_MIX_SQL = _with_summaries(f"""
, a AS (SELECT shop_id, coalesce(sum(income) FILTER (WHERE tag = 'ALL'), 0) AS al,
               coalesce(sum(income) FILTER (WHERE tag = 'TB'), 0) AS tb, coalesce(sum(income) FILTER (WHERE tag = 'TC'), 0) AS tc
        FROM ds WHERE day {RANGE} GROUP BY shop_id)
SELECT shop_id, 'TB' AS channel, CAST(tb AS DECIMAL(38,2)) AS income,
       coalesce(CAST(tb AS DOUBLE) / nullif(CAST(al AS DOUBLE), 0), 0.0) AS share FROM a
UNION ALL
SELECT shop_id, 'TC', CAST(tc AS DECIMAL(38,2)), coalesce(CAST(tc AS DOUBLE) / nullif(CAST(al AS DOUBLE), 0), 0.0) FROM a
""")

NEW_VS_RETURNING_SQL = _with_summaries(f"""
, e AS (SELECT DISTINCT d.shop_id, d.buyer_id, coalesce(d.day = bt.first_day, false) AS is_new
        FROM ds d LEFT JOIN bt ON bt.shop_id = d.shop_id AND bt.buyer_id = d.buyer_id
        WHERE d.tag = 'ALL' AND d.paid = 2 AND d.buyer_id IS NOT NULL AND d.day {RANGE})
SELECT shop_id, 'new' AS kind, count(DISTINCT buyer_id) FILTER (WHERE is_new) AS buyers FROM e GROUP BY shop_id
UNION ALL
SELECT shop_id, 'returning', count(DISTINCT buyer_id) FILTER (WHERE NOT is_new) FROM e GROUP BY shop_id
""")

TOP_BUYERS_SQL = _with_summaries(f"""
, a AS (SELECT shop_id, tag, buyer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, CAST(sum(income) AS DECIMAL(38,2)) AS income
        FROM ds WHERE buyer_id IS NOT NULL AND day {RANGE} AND (tag <> 'ALL' OR po_flag = 'PO') GROUP BY ALL)
SELECT shop_id, tag, rank, buyer_id, amount, income FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY shop_id, tag ORDER BY amount DESC, buyer_id) AS INTEGER) AS rank FROM a)
WHERE rank <= 10
""")

TRADE_BOARD_SQL = _with_summaries(f"""
SELECT shop_id, tag, day, count(DISTINCT buyer_id) AS buyers, count(DISTINCT order_id) AS orders,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount, count(DISTINCT buyer_id) FILTER (WHERE is_settled) AS settled_buyers,
       coalesce(sum(lines) FILTER (WHERE is_settled), 0) AS settled_lines, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS paid_amount,
       coalesce(CAST(sum(paid_amount) AS DOUBLE) / nullif(count(DISTINCT buyer_id) FILTER (WHERE is_settled), 0), 0.0)
         AS paid_per_settled_buyer
FROM ds WHERE day {RANGE} GROUP BY ALL
""")

WHOLESALE_SUMMARY_SQL = _with_summaries(f"""
, d AS (SELECT shop_id, sum(amount) AS amount, sum(income) AS income, sum(lines) AS lines, count(DISTINCT buyer_id) AS buyers
        FROM ds WHERE tag = 'TB' AND day {RANGE} GROUP BY shop_id),
r AS (SELECT shop_id, sum(refunded_amount) AS refunded_amount, sum(successes) AS refunds FROM rs
      WHERE tag = 'TB' AND refund_day {RANGE} GROUP BY shop_id)
SELECT coalesce(d.shop_id, r.shop_id) AS shop_id, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(income, 0) AS DECIMAL(38,2)) AS income, coalesce(lines, 0) AS lines, coalesce(buyers, 0) AS buyers,
       CAST(coalesce(refunded_amount, 0) AS DECIMAL(38,2)) AS refunded_amount, coalesce(refunds, 0) AS refunds
FROM d FULL JOIN r ON d.shop_id = r.shop_id
""")

GROUP_BUY_BOARD_SQL = _with_summaries(f"""
, d AS (SELECT shop_id, day, sum(amount) AS amount, sum(income) AS commission, sum(lines) AS lines,
               count(DISTINCT buyer_id) AS buyers FROM ds WHERE tag = 'TG' AND day {RANGE} GROUP BY ALL),
r AS (SELECT shop_id, refund_day AS day, sum(refunded_amount) AS refunded_amount FROM rs
      WHERE tag = 'TG' AND refund_day {RANGE} GROUP BY ALL)
SELECT coalesce(d.shop_id, r.shop_id) AS shop_id, coalesce(d.day, r.day) AS day,
       CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount, CAST(coalesce(commission, 0) AS DECIMAL(38,2)) AS commission,
       coalesce(lines, 0) AS lines, coalesce(buyers, 0) AS buyers,
       CAST(coalesce(refunded_amount, 0) AS DECIMAL(38,2)) AS refunded_amount
FROM d FULL JOIN r ON d.shop_id IS NOT DISTINCT FROM r.shop_id AND d.day = r.day
""")

PURCHASES_BY_SQL = _with_summaries(f"""
, d AS (SELECT * FROM ds WHERE tag = 'TB' AND is_settled AND buyer_id IS NOT NULL AND day {RANGE})
SELECT buyer_id AS buyer_shop_id, day, 'sku' AS kind, sku_id AS dim_id, CAST(sum(qty) AS DECIMAL(38,8)) AS settled_qty,
       CAST(sum(amount) AS DECIMAL(38,2)) AS settled_amount FROM d GROUP BY ALL
UNION ALL
SELECT buyer_id, day, 'supplier', shop_id, CAST(sum(qty) AS DECIMAL(38,8)), CAST(sum(amount) AS DECIMAL(38,2)) FROM d GROUP BY ALL
""")

TOP_PRODUCTS_SQL = _with_summaries(f"""
, d AS (SELECT * FROM ds WHERE tag = 'ALL' AND day {RANGE}),
tot AS (SELECT shop_id, day, sum(amount) AS t FROM d GROUP BY ALL),
p AS (SELECT shop_id, day, sku_id, CAST(coalesce(sum(amount) FILTER (WHERE paid = 2), 0) AS DECIMAL(38,2)) AS amount,
             count(DISTINCT buyer_id) FILTER (WHERE paid = 2) AS buyers FROM d WHERE sku_id IS NOT NULL GROUP BY ALL),
j AS (SELECT p.*, coalesce(CAST(p.amount AS DOUBLE) / nullif(CAST(tot.t AS DOUBLE), 0), 0.0) AS share
      FROM p JOIN tot USING (shop_id, day) WHERE p.amount > 0)
SELECT shop_id, rank, day, sku_id, amount, buyers, share FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY shop_id ORDER BY amount DESC, day, sku_id) AS INTEGER) AS rank FROM j)
WHERE rank <= 10
""")

REFUND_REASON_BOARD_SQL = _with_summaries(f"""
, a AS (SELECT shop_id, tag, refund_day, refund_reason, sum(requests) AS requests, sum(successes) AS successes,
               CAST(sum(refunded_amount) AS DECIMAL(38,2)) AS refunded_amount FROM rs WHERE refund_day {RANGE} GROUP BY ALL)
SELECT shop_id, tag, refund_day, refund_reason, requests, successes, refunded_amount,
       coalesce(CAST(requests AS DOUBLE) / nullif(sum(requests) OVER w, 0), 0.0) AS request_share,
       coalesce(CAST(refunded_amount AS DOUBLE) / nullif(CAST(sum(refunded_amount) OVER w AS DOUBLE), 0), 0.0) AS amount_share
FROM a WINDOW w AS (PARTITION BY shop_id, tag, refund_day)
""")

ACTIVE_BUYERS_SQL = f"""
WITH o AS (SELECT shop_id, buyer_id, {utc_date('create_time')} AS day
           FROM ({CHILD_ORDERS}) WHERE buyer_id IS NOT NULL AND {utc_date('create_time')} <= DATE '2026-03-20'),
d AS (SELECT DISTINCT shop_id, buyer_id, day FROM o),
r AS (SELECT *, row_number() OVER (PARTITION BY shop_id, buyer_id ORDER BY day DESC) AS rk,
             min(day) OVER (PARTITION BY shop_id, buyer_id) AS first_day FROM d)
SELECT a.shop_id, a.buyer_id, a.first_day, b.day AS last_day, a.day AS final_day
FROM r a LEFT JOIN r b ON b.shop_id = a.shop_id AND b.buyer_id = a.buyer_id AND b.rk = 2
WHERE a.rk = 1 AND a.day = DATE '2026-03-20'
"""


def signed_half_up(num: str, den: str, places: int) -> str:
    """Half-up (away from zero) rounding of a money ratio of any sign, 0 on a zero divisor."""
    scale = 10**places
    a, t = f"CAST(({num}) * 100 AS HUGEINT)", f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"CASE WHEN coalesce({den}, 0) = 0 THEN 0.0 ELSE sign({a}) * sign({t}) * "
        f"CAST((abs({a}) * {2 * scale} + abs({t})) // (2 * abs({t})) AS DOUBLE) / {scale} END"
    )


TOP_PRODUCTS_BY_PROFIT_SQL = f"""
WITH v1 AS ({V1_WIDE_SQL}),
agg AS (
  SELECT shop_id, item_name, sum(profit) AS profit, count(DISTINCT buyer_id) AS buyers
  FROM v1 WHERE settled AND po_type IS NULL AND order_day {WINDOW} GROUP BY shop_id, item_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY profit DESC, item_name ASC NULLS LAST) AS rnk,
         sum(profit) OVER (PARTITION BY shop_id) AS total
  FROM agg)
SELECT shop_id, CAST(rnk AS INTEGER) AS rank, item_name, CAST(profit AS DECIMAL(38,2)) AS profit, buyers,
       {signed_half_up('profit', 'total', 4)} AS share
FROM ranked WHERE rnk <= 10
"""

DEAL_REPORT_SQL = f"""
WITH v AS (SELECT * FROM ({V1_WIDE_SQL}) WHERE po_type IS NULL AND order_day {WINDOW}),
sl AS ({SHIPMENT_LINES_V1_SQL}),
tc AS (SELECT shop_id, 'TC' AS channel, buyer_id, settled, CAST(num AS DECIMAL(38,8)) AS qty, list_amount AS amount,
              profit AS income FROM v WHERE channel = 'TC'),
tb AS (SELECT sl.shop_id, 'TB' AS channel, v.buyer_id, v.settled, CAST(sl.real_outbound_num AS DECIMAL(38,8)) AS qty,
              sl.real_outbound_num * sl.price AS amount,
              v.cost_price * sl.real_outbound_num AS income
       FROM sl JOIN v ON sl.order_detail_id = v.line_id WHERE NOT sl.is_return AND sl.ship_day {WINDOW}),
u AS (SELECT * FROM tc UNION ALL SELECT * FROM tb),
t AS (SELECT *, channel AS tag FROM u UNION ALL SELECT *, 'all' FROM u),
a AS (SELECT shop_id, tag, CAST(coalesce(sum(amount) FILTER (WHERE settled), 0) AS DECIMAL(38,2)) AS settled_amount,
             count(*) FILTER (WHERE settled) AS settled_lines,
             CAST(coalesce(sum(qty) FILTER (WHERE settled), 0) AS DECIMAL(38,8)) AS settled_qty,
             count(DISTINCT buyer_id) FILTER (WHERE settled) AS settled_buyers,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS ordered_amount, count(*) AS ordered_lines,
             count(DISTINCT buyer_id) AS ordered_buyers, CAST(coalesce(sum(income), 0) AS DECIMAL(38,2)) AS income
      FROM t GROUP BY ALL),
k AS (SELECT DISTINCT shop_id, unnest(['TC', 'TB', 'all']) AS tag FROM u)
SELECT k.shop_id, k.tag AS channel, CAST(coalesce(settled_amount, 0) AS DECIMAL(38,2)) AS settled_amount,
       coalesce(settled_lines, 0) AS settled_lines, CAST(coalesce(settled_qty, 0) AS DECIMAL(38,8)) AS settled_qty,
       coalesce(settled_buyers, 0) AS settled_buyers, CAST(coalesce(ordered_amount, 0) AS DECIMAL(38,2)) AS ordered_amount,
       coalesce(ordered_lines, 0) AS ordered_lines, coalesce(ordered_buyers, 0) AS ordered_buyers,
       CAST(coalesce(income, 0) AS DECIMAL(38,2)) AS income
FROM k LEFT JOIN a ON a.shop_id IS NOT DISTINCT FROM k.shop_id AND a.tag = k.tag
"""

REFUND_SKUS_SQL = f"""
WITH r AS (SELECT * FROM ({REFUND_FACT_SQL}) WHERE refund_day {WINDOW}),
rt AS (SELECT *, CASE WHEN channel = 'TC' THEN 'TC' ELSE 'TB' END AS tag FROM r UNION ALL SELECT *, 'all' FROM r),
ra AS (SELECT shop_id, tag, sku_id, count(DISTINCT refund_id) AS requests,
              count(DISTINCT refund_id) FILTER (WHERE refund_status = 6) AS successes,
              CAST(coalesce(sum(refund_amount) FILTER (WHERE refund_status = 6), 0) AS DECIMAL(38,2)) AS refunded_amount,
              count(DISTINCT refund_reason) AS reasons FROM rt GROUP BY ALL),
v AS (SELECT * FROM ({V1_WIDE_SQL}) WHERE po_type IS NULL AND paid = 2 AND order_day {WINDOW}),
vt AS (SELECT shop_id, channel AS tag, sku_id, list_amount FROM v UNION ALL SELECT shop_id, 'all', sku_id, list_amount FROM v),
pa AS (SELECT shop_id, tag, sku_id, sum(list_amount) AS paid_amount, count(*) AS paid_lines FROM vt GROUP BY ALL)
SELECT ra.shop_id, ra.tag, ra.sku_id, requests, successes, refunded_amount,
       CAST(coalesce(paid_amount, 0) AS DECIMAL(38,2)) AS paid_amount, coalesce(paid_lines, 0) AS paid_lines,
       CASE WHEN coalesce(paid_lines, 0) = 0 THEN 0.0
            ELSE CAST((CAST(successes AS HUGEINT) * 20000 + paid_lines) // (2 * paid_lines) AS DOUBLE) / 10000 END AS refund_rate,
       CASE WHEN requests = 0 THEN 0.0
            ELSE CAST((CAST(reasons AS HUGEINT) * 20000 + requests) // (2 * requests) AS DOUBLE) / 10000 END AS reason_spread
FROM ra LEFT JOIN pa ON pa.shop_id = ra.shop_id AND pa.tag = ra.tag AND pa.sku_id IS NOT DISTINCT FROM ra.sku_id
"""

TRADE_FUNNEL_SQL = _with_summaries(f"""
, d AS (SELECT shop_id, day, count(DISTINCT buyer_id) AS ordering_buyers, sum(lines) AS order_rows,
               sum(amount) AS amount, count(DISTINCT buyer_id) FILTER (WHERE is_settled) AS settled_buyers,
               coalesce(sum(lines) FILTER (WHERE is_settled), 0) AS settled_lines, sum(paid_amount) AS paid_amount
        FROM ds WHERE tag = 'ALL' AND day {RANGE} GROUP BY ALL),
v AS (SELECT shop_id, day, count(DISTINCT {VISITOR}) AS visitors FROM vs WHERE day {RANGE} GROUP BY ALL)
SELECT coalesce(d.shop_id, v.shop_id) AS shop_id, coalesce(d.day, v.day) AS day, coalesce(visitors, 0) AS visitors,
       coalesce(ordering_buyers, 0) AS ordering_buyers, coalesce(order_rows, 0) AS order_rows,
       CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount, coalesce(settled_buyers, 0) AS settled_buyers,
       coalesce(settled_lines, 0) AS settled_lines, CAST(coalesce(paid_amount, 0) AS DECIMAL(38,2)) AS paid_amount,
       coalesce(CAST(paid_amount AS DOUBLE) / nullif(ordering_buyers, 0), 0.0) AS paid_per_buyer
FROM d FULL JOIN v ON d.shop_id = v.shop_id AND d.day = v.day
""")

RETAIL_SUMMARY_SQL = _with_summaries(f"""
, d AS (SELECT shop_id, sum(amount) AS amount, sum(income) AS income, sum(lines) AS lines, count(DISTINCT buyer_id) AS buyers,
               count(DISTINCT buyer_id) FILTER (WHERE is_settled) AS settled_buyers
        FROM ds WHERE tag = 'TC' AND day {RANGE} GROUP BY shop_id),
r AS (SELECT shop_id, sum(refunded_amount) AS refunded_amount, sum(successes) AS refunds FROM rs
      WHERE tag = 'TC' AND refund_day {RANGE} GROUP BY shop_id),
v AS (SELECT shop_id, sum(pv) AS h5_pv, count(DISTINCT {VISITOR}) AS h5_uv FROM vs WHERE source = 'H5' AND day {RANGE} GROUP BY shop_id),
k AS (SELECT shop_id FROM d UNION SELECT shop_id FROM r UNION SELECT shop_id FROM v)
SELECT k.shop_id, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount, CAST(coalesce(income, 0) AS DECIMAL(38,2)) AS income,
       coalesce(lines, 0) AS lines, coalesce(buyers, 0) AS buyers, coalesce(settled_buyers, 0) AS settled_buyers,
       CAST(coalesce(refunded_amount, 0) AS DECIMAL(38,2)) AS refunded_amount, coalesce(refunds, 0) AS refunds,
       coalesce(h5_pv, 0) AS h5_pv, coalesce(h5_uv, 0) AS h5_uv,
       coalesce(CAST(settled_buyers AS DOUBLE) / nullif(h5_uv, 0), 0.0) AS settled_per_uv
FROM k LEFT JOIN d USING (shop_id) LEFT JOIN r USING (shop_id) LEFT JOIN v USING (shop_id)
""")

SKU_DETAIL_SQL = _with_summaries(f"""
, s AS (SELECT shop_id, sku_id, sum(settled_qty) AS settled_qty, sum(paid_amount) AS paid_amount, sum(lines) AS lines
        FROM ss WHERE tag = 'ALL' AND sku_id IS NOT NULL AND day {RANGE} GROUP BY ALL),
b AS (SELECT shop_id, sku_id, count(DISTINCT buyer_id) AS settled_buyers FROM ds
      WHERE tag = 'ALL' AND is_settled AND day {RANGE} GROUP BY ALL),
v AS (SELECT shop_id, sku_id, sum(pv) AS pv, count(DISTINCT {VISITOR}) AS uv FROM vs
      WHERE sku_id IS NOT NULL AND day {RANGE} GROUP BY ALL)
SELECT s.shop_id, s.sku_id, coalesce(v.pv, 0) AS pv, coalesce(v.uv, 0) AS uv, CAST(s.settled_qty AS DECIMAL(38,8)) AS settled_qty,
       coalesce(b.settled_buyers, 0) AS settled_buyers, CAST(s.paid_amount AS DECIMAL(38,2)) AS paid_amount, s.lines,
       coalesce(CAST(coalesce(b.settled_buyers, 0) AS DOUBLE) / nullif(coalesce(v.uv, 0), 0), 0.0) AS buyers_per_uv
FROM s LEFT JOIN b USING (shop_id, sku_id) LEFT JOIN v USING (shop_id, sku_id)
""")

SKU_SALES_TREND_SQL = _with_summaries(f"""
, s AS (SELECT shop_id, sku_id, day, sum(paid_amount) AS paid_amount FROM ss
        WHERE tag = 'ALL' AND sku_id IS NOT NULL AND day {RANGE} GROUP BY ALL),
v AS (SELECT shop_id, sku_id, day, count(DISTINCT {VISITOR}) AS uv FROM vs WHERE sku_id IS NOT NULL AND day {RANGE} GROUP BY ALL),
b AS (SELECT shop_id, sku_id, day, count(DISTINCT buyer_id) AS settled_buyers FROM ds
      WHERE tag = 'ALL' AND is_settled AND sku_id IS NOT NULL AND day {RANGE} GROUP BY ALL),
k AS (SELECT shop_id, sku_id, day FROM s UNION SELECT shop_id, sku_id, day FROM v)
SELECT k.shop_id, k.sku_id, k.day, CAST(coalesce(paid_amount, 0) AS DECIMAL(38,2)) AS paid_amount, coalesce(uv, 0) AS uv,
       coalesce(settled_buyers, 0) AS settled_buyers,
       coalesce(CAST(coalesce(settled_buyers, 0) AS DOUBLE) / nullif(coalesce(uv, 0), 0), 0.0) AS buyers_per_uv
FROM k LEFT JOIN s USING (shop_id, sku_id, day) LEFT JOIN v USING (shop_id, sku_id, day) LEFT JOIN b USING (shop_id, sku_id, day)
""")

PRODUCT_SALES_REFUNDS_SQL = _with_summaries(f"""
, s AS (SELECT shop_id, sku_id, sum(settled_qty) AS settled_qty, sum(paid_amount) AS paid_amount FROM ss
        WHERE tag = 'ALL' AND day {RANGE} GROUP BY ALL),
r AS (SELECT shop_id, sku_id, sum(refunded_amount) AS refunded_amount FROM rs WHERE tag = 'ALL' AND refund_day {RANGE} GROUP BY ALL)
SELECT coalesce(s.shop_id, r.shop_id) AS shop_id, coalesce(s.sku_id, r.sku_id) AS sku_id,
       CAST(coalesce(settled_qty, 0) AS DECIMAL(38,8)) AS settled_qty, CAST(coalesce(paid_amount, 0) AS DECIMAL(38,2)) AS paid_amount,
       CAST(coalesce(refunded_amount, 0) AS DECIMAL(38,2)) AS refunded_amount
FROM s FULL JOIN r ON s.shop_id = r.shop_id AND s.sku_id IS NOT DISTINCT FROM r.sku_id
""")

REFUND_SKU_BOARD_SQL = _with_summaries(f"""
, r AS (SELECT shop_id, tag, refund_day, sku_id, sum(requests) AS requests, sum(successes) AS successes,
               sum(refunded_amount) AS refunded_amount, count(DISTINCT refund_reason) FILTER (WHERE successes > 0) AS reasons
        FROM rs WHERE refund_day {RANGE} GROUP BY ALL),
s AS (SELECT shop_id, tag, day, sku_id, sum(amount) AS ordered_amount FROM ss WHERE day {RANGE} GROUP BY ALL)
SELECT r.shop_id, r.tag, r.refund_day, r.sku_id, requests, successes, CAST(refunded_amount AS DECIMAL(38,2)) AS refunded_amount,
       CAST(coalesce(ordered_amount, 0) AS DECIMAL(38,2)) AS ordered_amount,
       coalesce(CAST(refunded_amount AS DOUBLE) / nullif(CAST(coalesce(ordered_amount, 0) AS DOUBLE), 0), 0.0) AS refund_rate,
       coalesce(CAST(reasons AS DOUBLE) / nullif(successes, 0), 0.0) AS reasons_per_success
FROM r LEFT JOIN s ON s.shop_id IS NOT DISTINCT FROM r.shop_id AND s.tag = r.tag AND s.day = r.refund_day
                   AND s.sku_id IS NOT DISTINCT FROM r.sku_id
""")

TRAFFIC_TREND_SQL = _with_summaries(f"""
, c AS (SELECT * FROM ({CLICK_FACT_SQL}) WHERE day {RANGE}),
pv AS (SELECT shop_id, day, visitor, count(*) AS views,
              coalesce(CAST(epoch_us(max(time_in)) - epoch_us(min(time_in)) AS DOUBLE) / 1e6, 0.0) AS dwell,
              coalesce(max(time_in) FILTER (WHERE page_type = 'goods') = max(time_in), false) AS ex
       FROM c GROUP BY ALL),
a AS (SELECT shop_id, day, sum(views) AS pv, count(*) AS uv, sum(dwell) AS dw, sum(CASE WHEN ex THEN 1 ELSE 0 END) AS exits
      FROM pv GROUP BY ALL),
u AS (SELECT shop_id, day, count(DISTINCT user_id) AS users FROM c WHERE NOT (user_id IS NULL OR trim(user_id) = '') GROUP BY ALL),
b AS (SELECT shop_id, day, count(DISTINCT buyer_id) AS sb FROM ds WHERE tag = 'ALL' AND is_settled AND day {RANGE} GROUP BY ALL)
SELECT a.shop_id, a.day, a.pv, a.uv, coalesce(u.users, 0) AS users, a.dw / a.uv AS dwell_per_uv,
       CAST(a.pv AS DOUBLE) / a.uv AS pv_per_uv, CAST(a.exits AS DOUBLE) / a.uv AS exits_per_uv,
       coalesce(b.sb, 0) AS settled_buyers, CAST(coalesce(b.sb, 0) AS DOUBLE) / a.uv AS conversion
FROM a LEFT JOIN u USING (shop_id, day) LEFT JOIN b USING (shop_id, day)
""")


NORMALIZE_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT ON (log_file, log_offset, table_name) * FROM binlog_entries WHERE entry_type = 'ROWDATA'),
x AS (SELECT *, unnest(range(len(rows))) AS i FROM e)
SELECT log_file, log_offset, CAST(i AS INTEGER) AS row_index, epoch_ms(execute_time) AS execute_time, schema_name,
       table_name, lower(event_type) AS event_type,
       CASE WHEN lower(event_type) = 'delete' THEN rows[i + 1].before ELSE rows[i + 1].after END AS columns
FROM x
"""


def _num0(k: str, typ: str) -> str:
    v = f"columns['{k}']"
    return f"coalesce(TRY_CAST(CASE WHEN {v} IS NULL OR trim({v}) = '' THEN '0' ELSE trim({v}) END AS {typ}), 0) AS {k}"


def _ts(k: str) -> str:
    v = f"columns['{k}']"
    return f"CASE WHEN {v} IS NULL OR trim({v}) = '' THEN NULL ELSE try_strptime(trim({v}), '%Y-%m-%d %H:%M:%S') END AS {k}"


_M = "DECIMAL(18,2)"

ORDER_EVENTS_SQL = f"""
SELECT log_file, log_offset, row_index, event_type, execute_time,
       {_num0('order_id', 'BIGINT')}, {_num0('parent_order_id', 'BIGINT')}, {_num0('order_type', 'INTEGER')},
       {_num0('status', 'INTEGER')}, {_num0('paid', 'INTEGER')}, {_num0('refund', 'INTEGER')}, {_num0('shop_id', 'BIGINT')},
       {_num0('buyer_id', 'BIGINT')}, {_num0('group_leader_shop_id', 'BIGINT')}, {_num0('total_money', _M)},
       {_num0('freight_money', _M)}, {_num0('discount_money', _M)}, {_num0('group_purchase_commission', _M)},
       {_ts('payment_time')}, {_ts('create_time')}, {_ts('modify_time')}
FROM ({NORMALIZE_CHANGES_SQL})
WHERE table_name = 'orders' AND TRY_CAST(trim(columns['parent_order_id']) AS BIGINT) <> 0
  AND NOT (columns['create_time'] IS NULL OR trim(columns['create_time']) = '')
"""

ORDER_CHANGE_STREAM_SQL = f"""
SELECT log_file, log_offset, row_index, event_type, order_id, parent_order_id, order_type, status, paid, refund, shop_id,
       buyer_id, group_leader_shop_id, total_money, freight_money, discount_money, group_purchase_commission, payment_time,
       create_time, modify_time, CAST(create_time AS DATE) AS day, CAST(hour(create_time) AS INTEGER) AS hour
FROM ({ORDER_EVENTS_SQL})
"""

REFUND_EVENTS_SQL = f"""
SELECT log_file, log_offset, row_index, event_type, {_num0('id', 'BIGINT')}, {_num0('order_id', 'BIGINT')},
       {_num0('shop_id', 'BIGINT')}, {_num0('buyer_id', 'BIGINT')}, {_num0('type', 'INTEGER')},
       {_num0('refund_status', 'INTEGER')}, columns['refund_reason'] AS refund_reason, {_num0('refund_total_money', _M)},
       {_ts('create_time')}, {_ts('modify_time')}
FROM ({NORMALIZE_CHANGES_SQL})
WHERE table_name = 'refund_apply' AND NOT (columns['create_time'] IS NULL OR trim(columns['create_time']) = '')
"""

REFUND_CHANGE_STREAM_SQL = f"""
SELECT *, CAST(create_time AS DATE) AS day, CAST(hour(create_time) AS INTEGER) AS hour FROM ({REFUND_EVENTS_SQL})
"""

REFUND_LINE_EVENTS_SQL = f"""
SELECT log_file, log_offset, row_index, event_type, {_num0('id', 'BIGINT')}, {_num0('refund_id', 'BIGINT')},
       {_num0('order_id', 'BIGINT')}, {_num0('item_id', 'BIGINT')}, {_num0('sku_id', 'BIGINT')},
       {_num0('refund_num', _M)}, {_num0('refund_price', _M)}, {_ts('create_time')}
FROM ({NORMALIZE_CHANGES_SQL})
WHERE table_name = 'refund_detail' AND NOT (columns['create_time'] IS NULL OR trim(columns['create_time']) = '')
"""

REFUND_LINE_CHANGE_STREAM_SQL = f"""
SELECT *, CAST(create_time AS DATE) AS day, CAST(hour(create_time) AS INTEGER) AS hour FROM ({REFUND_LINE_EVENTS_SQL})
"""

ORDER_LINE_EVENTS_SQL = f"""
WITH l AS (
  SELECT log_file, log_offset, row_index, event_type, {_num0('id', 'BIGINT')}, {_num0('order_id', 'BIGINT')},
         {_num0('item_id', 'BIGINT')}, {_num0('sku_id', 'BIGINT')}, {_num0('num', _M)}, {_num0('payment_price', _M)},
         {_num0('cost_price', _M)}, {_ts('create_time')}
  FROM ({NORMALIZE_CHANGES_SQL}) WHERE table_name = 'order_detail'),
i AS ({CURRENT_ITEMS})
SELECT l.log_file, l.log_offset, l.row_index, l.event_type, l.id, l.order_id, l.item_id, l.sku_id, l.num, l.payment_price,
       l.cost_price, coalesce(i.shop_id, 0) AS shop_id, l.create_time, CAST(l.create_time AS DATE) AS day,
       CAST(hour(l.create_time) AS INTEGER) AS hour
FROM l LEFT JOIN i ON i.item_id = l.item_id
"""

SHIPMENT_CHANGE_JOIN_SQL = f"""
WITH n AS ({NORMALIZE_CHANGES_SQL}),
h AS (SELECT execute_time AS ht, {_num0('id', 'BIGINT')}, {_num0('order_id', 'BIGINT')}, {_num0('shop_id', 'BIGINT')},
             {_num0('buyer_shop_id', 'BIGINT')}
      FROM n WHERE table_name = 'outbound_bill' AND event_type = 'insert'),
l AS (SELECT execute_time AS lt, {_num0('id', 'BIGINT')}, {_num0('outbound_bill_id', 'BIGINT')}, {_num0('order_detail_id', 'BIGINT')},
             {_num0('sku_id', 'BIGINT')}, {_num0('order_num', _M)}, {_num0('price', _M)}, {_num0('real_outbound_num', _M)},
             {_ts('create_time')}
      FROM n WHERE table_name = 'outbound_bill_detail' AND event_type = 'insert')
SELECT h.id AS bill_id, l.id AS line_id, h.order_id, l.order_detail_id, h.shop_id, h.buyer_shop_id, l.sku_id, l.order_num,
       l.price, l.real_outbound_num, l.create_time, CAST(l.create_time AS DATE) AS day, CAST(hour(l.create_time) AS INTEGER) AS hour
FROM h JOIN l ON l.outbound_bill_id = h.id AND l.lt BETWEEN h.ht - INTERVAL 10 SECOND AND h.ht + INTERVAL 10 SECOND
"""


def latest_live(events_sql: str, key: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key}
               ORDER BY log_file DESC, log_offset DESC, row_index DESC) AS rn FROM ({events_sql}))
               WHERE rn = 1 AND event_type <> 'delete'"""


LIVE_ORDERS_SQL = latest_live(ORDER_CHANGE_STREAM_SQL, "order_id")

LIVE_ORDERS_CURRENT_SQL = f"""
SELECT order_id, shop_id, buyer_id, order_type, status, paid, total_money, discount_money, freight_money,
       group_leader_shop_id, create_time, day, hour
FROM ({LIVE_ORDERS_SQL})
"""

LIVE_DAY = "DATE '2026-03-14'"

LIVE_SALES_SQL = f"""
WITH o AS (SELECT * FROM ({LIVE_ORDERS_SQL}) WHERE day = {LIVE_DAY} AND paid = 2),
t AS (SELECT *, 'all' AS order_group FROM o
      UNION ALL SELECT *, CASE WHEN order_type = 1 THEN 'retail' WHEN order_type = 11 THEN 'group_buy' ELSE 'other' END FROM o)
SELECT shop_id, order_group, count(DISTINCT buyer_id) FILTER (WHERE buyer_id <> 0) AS paying_buyers,
       count(DISTINCT order_id) AS paid_orders, CAST(sum(total_money - discount_money) AS DECIMAL(38,2)) AS net_amount
FROM t GROUP BY ALL
"""

LIVE_LINES_SQL = latest_live(ORDER_LINE_EVENTS_SQL, "id")
LIVE_REFUNDS_SQL = latest_live(REFUND_CHANGE_STREAM_SQL, "id")
LIVE_REFUND_LINES_SQL = latest_live(REFUND_LINE_CHANGE_STREAM_SQL, "id")

LIVE_ORDER_TOTALS_SQL = f"""
WITH l AS (SELECT * FROM ({LIVE_LINES_SQL}) WHERE day = {LIVE_DAY}),
o AS ({LIVE_ORDERS_SQL}),
po AS (SELECT o.shop_id, o.order_id, any_value(o.buyer_id) AS buyer_id, any_value(o.freight_money) AS freight,
              sum(l.num) AS qty, sum(l.num * l.payment_price) AS amount, sum((l.payment_price - l.cost_price) * l.num) AS income
       FROM l JOIN o ON o.order_id = l.order_id GROUP BY o.shop_id, o.order_id)
SELECT shop_id, CAST(sum(qty) AS DECIMAL(38,2)) AS qty, CAST(sum(amount + coalesce(freight, 0)) AS DECIMAL(38,2)) AS amount,
       CAST(sum(income) AS DECIMAL(38,2)) AS income, count(DISTINCT buyer_id) FILTER (WHERE buyer_id <> 0) AS buyers
FROM po GROUP BY shop_id
"""

LIVE_UNREFUNDED_SALES_SQL = f"""
WITH o AS (SELECT * FROM ({LIVE_ORDERS_SQL}) WHERE day = {LIVE_DAY} AND paid = 2
           AND order_id NOT IN (SELECT order_id FROM ({LIVE_REFUNDS_SQL}) WHERE refund_status = 6)),
t AS (SELECT 'seller' AS role, shop_id AS sid, * FROM o
      UNION ALL SELECT 'leader', group_leader_shop_id, * FROM o WHERE order_type = 11 AND group_leader_shop_id <> 0)
SELECT role, sid AS shop_id, count(DISTINCT buyer_id) FILTER (WHERE buyer_id <> 0) AS buyers, count(DISTINCT order_id) AS orders,
       CAST(sum(total_money - discount_money + freight_money) AS DECIMAL(38,2)) AS amount
FROM t GROUP BY ALL
"""

LIVE_NET_REVENUE_SQL = f"""
WITH o AS (SELECT * FROM ({LIVE_ORDERS_SQL}) WHERE day = {LIVE_DAY} AND paid = 2),
rl AS (SELECT l.order_id, sum(l.refund_num * l.refund_price) AS refunded
       FROM ({LIVE_REFUND_LINES_SQL}) l JOIN ({LIVE_REFUNDS_SQL}) r ON r.id = l.refund_id
       WHERE r.refund_status = 6 GROUP BY l.order_id)
SELECT o.shop_id, CAST(sum(total_money - discount_money + freight_money - coalesce(refunded, 0)) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT o.order_id) FILTER (WHERE refunded IS NULL) AS orders,
       count(DISTINCT buyer_id) FILTER (WHERE refunded IS NULL AND buyer_id <> 0) AS buyers
FROM o LEFT JOIN rl ON rl.order_id = o.order_id GROUP BY o.shop_id
"""

LIVE_TOP_PAID_SQL = f"""
WITH o AS (SELECT order_id, shop_id FROM ({LIVE_ORDERS_SQL}) WHERE day = {LIVE_DAY} AND paid = 2),
a AS (SELECT o.shop_id, l.item_id, CAST(sum(l.num * l.payment_price) AS DECIMAL(38,2)) AS amount,
             CAST(sum(l.num) AS DECIMAL(38,2)) AS qty
      FROM ({LIVE_LINES_SQL}) l JOIN o ON o.order_id = l.order_id GROUP BY ALL)
SELECT shop_id, rank, item_id, amount, qty FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY shop_id ORDER BY amount DESC, item_id) AS INTEGER) AS rank FROM a)
WHERE rank <= 5
"""

LIVE_INCOME_MIX_SQL = f"""
WITH o AS (SELECT order_id, shop_id, order_type, paid FROM ({LIVE_ORDERS_SQL}) WHERE day = {LIVE_DAY}),
sh AS (SELECT DISTINCT order_id FROM ({SHIPMENT_CHANGE_JOIN_SQL})),
j AS (SELECT o.shop_id, l.*, o.order_type, o.paid, sh.order_id IS NOT NULL AS shipped
      FROM ({LIVE_LINES_SQL}) l JOIN o ON o.order_id = l.order_id LEFT JOIN sh ON sh.order_id = l.order_id),
r AS (SELECT shop_id, paid = 2 AND order_type = 1 AS retail, order_type <> 1 AND shipped AS wholesale, * EXCLUDE (shop_id) FROM j),
a AS (SELECT shop_id, CAST(coalesce(sum((payment_price - cost_price) * num) FILTER (WHERE retail), 0) AS DECIMAL(38,2)) AS ri,
             CAST(coalesce(sum(cost_price * num) FILTER (WHERE wholesale), 0) AS DECIMAL(38,2)) AS wi
      FROM r WHERE retail OR wholesale GROUP BY shop_id)
SELECT shop_id, ri AS retail_income, wi AS wholesale_income,
       coalesce(CAST(ri AS DOUBLE) / nullif(CAST(ri + wi AS DOUBLE), 0), 0.0) AS retail_share,
       coalesce(CAST(wi AS DOUBLE) / nullif(CAST(ri + wi AS DOUBLE), 0), 0.0) AS wholesale_share
FROM a
"""


def history_sql(table: str, key: str, cols: list[str], modified: str | None = "modify_time") -> str:
    """Versions per key and change day with inclusive validity dates."""
    ct = f"coalesce({modified}, create_time)" if modified else "create_time"
    day = utc_date(ct)
    out = ", ".join(cols)
    return f"""
WITH w AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, {day} AS valid_from,
         row_number() OVER (PARTITION BY {key}, {day} ORDER BY {ct} DESC, dt DESC) AS rn FROM {table}) WHERE rn = 1)
SELECT {key}, {out}, valid_from,
       coalesce(CAST(lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) - INTERVAL 1 DAY AS DATE),
                DATE '9999-12-31') AS valid_to
FROM w
"""


ORDER_LINE_HISTORY_SQL = history_sql("trade_order_lines", "id", ["order_id", "sku_id", "num", "payment_price"])
REFUND_HISTORY_SQL = history_sql(
    "refund_requests", "id", ["order_id", "shop_id", "refund_status", "refund_reason", "refund_total_money"]
)
REFUND_LINE_HISTORY_SQL = history_sql(
    "refund_request_lines", "id", ["refund_id", "sku_id", "refund_num", "refund_price", "refund_money"]
)
SHIPMENT_HISTORY_SQL = history_sql(
    "outbound_bills", "id", ["order_id", "shop_id", "type", "status", "buyer_shop_id", "warehouse_code"]
)
SHIPMENT_LINE_HISTORY_SQL = history_sql(
    "outbound_bill_lines", "id",
    ["outbound_bill_id", "order_detail_id", "sku_id", "order_num", "price", "real_outbound_num"], modified=None,
)
ITEM_HISTORY_SQL = history_sql("goods_items", "item_id", ["shop_id", "cid", "item_name", "status"], modified="update_time")

CLICK_STREAM_SQL = f"""
WITH p AS (
  SELECT trim(pl) AS payload FROM (SELECT split_part(line, 'track:', 2) AS pl
                                   FROM (SELECT DISTINCT line FROM click_log WHERE contains(line, 'track:')))
  WHERE contains(pl, 'event') AND contains(pl, 'userId')),
j AS (SELECT json_extract_string(payload, '$.timeIn') AS timeIn, json_extract_string(payload, '$.shopId') AS shopId,
             json_extract_string(payload, '$.ip') AS ip, json_extract_string(payload, '$.loginToken') AS loginToken,
             json_extract_string(payload, '$.skuId') AS skuId, json_extract_string(payload, '$.itemId') AS itemId,
             json_extract_string(payload, '$.event') AS event, json_extract_string(payload, '$.userId') AS userId
      FROM p WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
i AS ({CURRENT_ITEMS}),
k AS (SELECT j.*, {IP_NUMBER_SQL.format(ip='j.ip')} AS ipn,
             epoch_ms(CAST(floor(TRY_CAST(timeIn AS BIGINT) / 1000) AS BIGINT) * 1000) AS time_in, i.item_name AS iname
      FROM j LEFT JOIN i ON CAST(i.item_id AS VARCHAR) = j.itemId AND NOT coalesce(contains(j.event, '_home'), false))
SELECT time_in, CAST(time_in AS DATE) AS day, CAST(hour(time_in) AS INTEGER) AS hour, shopId AS shop_id,
       coalesce(loginToken, '') AS login_token, k.ip, userId AS user_id, event,
       CASE WHEN contains(event, '_home') THEN '' ELSE skuId END AS sku_id,
       CASE WHEN contains(event, '_home') THEN '' ELSE itemId END AS item_id, iname AS item_name,
       {_PROV} AS province, {_CITY} AS city
FROM k LEFT JOIN ip_ranges r ON k.ipn BETWEEN r.ip_start AND r.ip_end
"""

CLICK_LOG_LANDING_SQL = f"""
SELECT {utc_date('received_at')} AS arrival_day, split_part(line, 'track:', 2) AS payload
FROM click_log WHERE contains(line, 'track:')
"""

EVENT_FIELD_CATALOG_SQL = f"""
WITH l AS (SELECT line, min(received_at) AS received_at FROM click_log WHERE contains(line, 'track:') GROUP BY line),
p AS (SELECT line, received_at, trim(split_part(line, 'track:', 2)) AS payload FROM l),
e AS (SELECT *, json_extract_string(payload, '$.event') AS event, json_extract_string(payload, '$.title') AS title
      FROM p WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT *, row_number() OVER (PARTITION BY event ORDER BY received_at, line) AS first_rank,
             row_number() OVER (PARTITION BY event ORDER BY received_at DESC, line DESC) AS last_rank
      FROM e WHERE event IS NOT NULL AND event <> 'null')
SELECT f.event, f.title, list_sort(json_keys(z.payload)) AS fields, {utc_date('f.received_at')} AS created_day,
       {utc_date('z.received_at')} AS updated_day
FROM r f JOIN r z ON z.event = f.event AND z.last_rank = 1 WHERE f.first_rank = 1
"""

CS_VISITOR = "CASE WHEN trim(coalesce(login_token, '')) <> '' THEN login_token ELSE ip END"

LIVE_HOURLY_SQL = f"""
WITH c AS (SELECT CAST(trim(shop_id) AS BIGINT) AS shop_id, {CS_VISITOR} AS visitor, printf('%02d:00', hour) AS hl
           FROM ({CLICK_STREAM_SQL}) WHERE day = {LIVE_DAY} AND regexp_full_match(trim(shop_id), '[0-9]+')),
o AS (SELECT *, printf('%02d:00', hour) AS hl FROM ({LIVE_ORDERS_SQL}) WHERE day = {LIVE_DAY} AND paid = 2),
cv AS (SELECT shop_id, hl, count(*) AS pv, count(DISTINCT visitor) AS uv FROM c GROUP BY ALL),
ov AS (SELECT shop_id, hl, count(DISTINCT order_id) AS orders, sum(total_money - discount_money) AS net,
              count(DISTINCT buyer_id) FILTER (WHERE buyer_id <> 0) AS buyers FROM o GROUP BY ALL)
SELECT coalesce(cv.shop_id, ov.shop_id) AS shop_id, coalesce(cv.hl, ov.hl) AS hour_label, coalesce(pv, 0) AS pv,
       coalesce(uv, 0) AS uv, coalesce(orders, 0) AS orders, CAST(coalesce(net, 0) AS DECIMAL(38,2)) AS net_amount,
       coalesce(buyers, 0) AS buyers,
       CASE WHEN coalesce(buyers, 0) = 0 THEN 0.0
            ELSE sign(net) * CAST((CAST(abs(net) * 100 AS HUGEINT) * 20 + buyers) // (2 * buyers) AS DOUBLE) / 1000 END
         AS amount_per_buyer,
       coalesce(CAST(coalesce(buyers, 0) AS DOUBLE) / nullif(coalesce(uv, 0), 0), 0.0) AS buyers_per_uv
FROM cv FULL JOIN ov ON cv.shop_id = ov.shop_id AND cv.hl = ov.hl
"""

LIVE_DAILY_SQL = f"""
WITH c AS (SELECT CAST(trim(shop_id) AS BIGINT) AS shop_id, {CS_VISITOR} AS visitor, day
           FROM ({CLICK_STREAM_SQL}) WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-30'
             AND regexp_full_match(trim(shop_id), '[0-9]+')),
o AS (SELECT * FROM ({LIVE_ORDERS_SQL}) WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-30' AND paid = 2),
cv AS (SELECT shop_id, day, count(*) AS pv, count(DISTINCT visitor) AS uv FROM c GROUP BY ALL),
ov AS (SELECT shop_id, day, count(DISTINCT order_id) AS orders, sum(total_money - discount_money) AS net,
              count(DISTINCT buyer_id) FILTER (WHERE buyer_id <> 0) AS buyers FROM o GROUP BY ALL)
SELECT coalesce(cv.shop_id, ov.shop_id) AS shop_id, coalesce(cv.day, ov.day) AS day, coalesce(pv, 0) AS pv,
       coalesce(uv, 0) AS uv, coalesce(orders, 0) AS orders, CAST(coalesce(net, 0) AS DECIMAL(38,2)) AS net_amount,
       coalesce(buyers, 0) AS buyers,
       CASE WHEN coalesce(uv, 0) = 0 THEN 0.0
            ELSE CAST((CAST(coalesce(buyers, 0) AS HUGEINT) * 20000 + uv) // (2 * uv) AS DOUBLE) / 100 END AS conversion_pct
FROM cv FULL JOIN ov ON cv.shop_id = ov.shop_id AND cv.day = ov.day
"""

LIVE_TOP_VIEWED_SQL = f"""
WITH c AS (SELECT CAST(trim(shop_id) AS BIGINT) AS shop_id, CAST(trim(item_id) AS BIGINT) AS item_id, item_name,
                  {CS_VISITOR} AS visitor
           FROM ({CLICK_STREAM_SQL}) WHERE day = {LIVE_DAY} AND event = 'page_H5_goods'
             AND regexp_full_match(trim(shop_id), '[0-9]+') AND regexp_full_match(trim(item_id), '[0-9]+')),
v AS (SELECT shop_id, item_id, count(DISTINCT visitor) AS uv, max(item_name) AS item_name FROM c GROUP BY ALL),
o AS (SELECT order_id, buyer_id FROM ({LIVE_ORDERS_SQL}) WHERE day = {LIVE_DAY} AND paid = 2),
b AS (SELECT l.item_id, count(DISTINCT o.buyer_id) FILTER (WHERE o.buyer_id <> 0) AS pb
      FROM ({LIVE_LINES_SQL}) l JOIN o ON o.order_id = l.order_id GROUP BY ALL),
j AS (SELECT v.*, coalesce(b.pb, 0) AS paying_buyers FROM v LEFT JOIN b USING (item_id))
SELECT shop_id, rank, item_id, item_name, uv, paying_buyers, CAST(paying_buyers AS DOUBLE) / uv AS buyers_per_uv FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY shop_id ORDER BY uv DESC, item_id) AS INTEGER) AS rank FROM j)
WHERE rank <= 5
"""

PRODUCT_FUNNEL_SQL = _with_summaries(f"""
, ih AS ({ITEM_HISTORY_SQL}),
lst AS (SELECT shop_id, unnest(generate_series(greatest(valid_from, DATE '2026-03-05'), least(valid_to, DATE '2026-03-25'),
                                               INTERVAL 1 DAY))::DATE AS day, item_id
        FROM ih WHERE status = 4 AND valid_from <= DATE '2026-03-25' AND valid_to >= DATE '2026-03-05'),
li AS (SELECT shop_id, day, count(DISTINCT item_id) AS listed_items FROM lst GROUP BY ALL),
c AS (SELECT * FROM ({CLICK_FACT_SQL}) WHERE day {RANGE}),
cv AS (SELECT shop_id, day, count(DISTINCT sku_id) AS visited_skus, count(*) FILTER (WHERE page_type = 'goods') AS product_pv,
              count(DISTINCT visitor) FILTER (WHERE page_type = 'goods') AS product_uv FROM c GROUP BY ALL),
sv AS (SELECT shop_id, day, count(DISTINCT sku_id) FILTER (WHERE paid_amount > 0) AS paid_skus, sum(qty) AS ordered_qty,
              sum(settled_qty) AS settled_qty FROM ss WHERE tag = 'ALL' AND day {RANGE} GROUP BY ALL),
k AS (SELECT shop_id, day FROM cv UNION SELECT shop_id, day FROM sv)
SELECT k.shop_id, k.day, coalesce(listed_items, 0) AS listed_items, coalesce(visited_skus, 0) AS visited_skus,
       coalesce(paid_skus, 0) AS paid_skus, coalesce(product_pv, 0) AS product_pv, coalesce(product_uv, 0) AS product_uv,
       CAST(coalesce(ordered_qty, 0) AS DECIMAL(38,8)) AS ordered_qty, CAST(coalesce(settled_qty, 0) AS DECIMAL(38,8)) AS settled_qty
FROM k LEFT JOIN cv USING (shop_id, day) LEFT JOIN sv USING (shop_id, day) LEFT JOIN li USING (shop_id, day)
""")


REFUND_DURATION_SQL = f"""
WITH t AS (SELECT id AS refund_id, shop_id, coalesce(modify_time, create_time) AS t FROM (SELECT DISTINCT * FROM refund_requests))
SELECT refund_id, {utc_date('t')} AS day, max(shop_id) AS shop_id, count(DISTINCT t) AS steps,
       timezone('UTC', min(t)) AS first_step, timezone('UTC', max(t)) AS last_step,
       round(CAST(epoch_us(max(t)) - epoch_us(min(t)) AS DOUBLE) / 1e6 / 60.0, 2) AS minutes
FROM t GROUP BY refund_id, {utc_date('t')}
"""

STOCK_FLOW_REPORT_SQL = f"""
WITH sl AS (SELECT * FROM ({SHIPMENT_LINES_V1_SQL}) WHERE ship_day {WINDOW} AND bill_status <> 3),
b AS ({current('outbound_bills', 'id')}),
j AS (SELECT sl.*, b.warehouse_code FROM sl LEFT JOIN b ON b.id = sl.bill_id),
k AS (SELECT shop_id, 1 AS kind, CAST(sku_id AS VARCHAR) AS dim_id, is_return, coalesce(real_outbound_num, 0) AS q FROM j
      UNION ALL SELECT shop_id, 2, warehouse_code, is_return, coalesce(real_outbound_num, 0) FROM j)
SELECT shop_id, kind, dim_id, CAST(coalesce(sum(q) FILTER (WHERE is_return), 0) AS DECIMAL(38,8)) AS in_qty,
       CAST(coalesce(sum(q) FILTER (WHERE NOT is_return), 0) AS DECIMAL(38,8)) AS out_qty
FROM k GROUP BY ALL
"""

REFUND_REPORT_SQL = f"""
WITH cr AS ({current('refund_requests', 'id')}),
times AS (SELECT id AS refund_id, CAST(epoch_us(coalesce(modify_time, create_time)) - epoch_us(create_time) AS DOUBLE) / 1e6 AS secs
          FROM cr),
sl AS ({SHIPMENT_LINES_V1_SQL}),
ret AS (SELECT DISTINCT order_id FROM sl WHERE is_return),
r AS (SELECT f.*, t.secs, CASE WHEN f.channel = 'TC' THEN 'TC' ELSE 'TB' END AS tg, ret.order_id IS NOT NULL AS returned
      FROM ({REFUND_FACT_SQL}) f LEFT JOIN times t ON t.refund_id = f.refund_id LEFT JOIN ret ON ret.order_id = f.order_id
      WHERE f.refund_day {WINDOW}),
pr AS (SELECT shop_id, tg, refund_id, bool_or(refund_status = 6) AS ok, max(secs) AS secs, coalesce(sum(refund_amount), 0) AS amount
       FROM r WHERE tg = 'TC' OR returned GROUP BY ALL),
t AS (SELECT *, tg AS tag FROM pr UNION ALL SELECT *, 'all' FROM pr),
a AS (SELECT shop_id, tag, CAST(floor(avg(CASE WHEN ok THEN secs / 60.0 ELSE 0.0 END)) AS BIGINT) AS mean_minutes,
             CAST(coalesce(sum(amount) FILTER (WHERE ok), 0) AS DECIMAL(38,2)) AS refunded_amount,
             count(DISTINCT refund_id) FILTER (WHERE ok) AS successes FROM t GROUP BY ALL),
shipped AS (SELECT DISTINCT order_detail_id FROM sl WHERE NOT is_return),
v AS (SELECT v.* FROM ({V1_WIDE_SQL}) v LEFT JOIN shipped s ON s.order_detail_id = v.line_id
      WHERE v.po_type IS NULL AND v.paid = 2 AND v.order_day {WINDOW} AND (v.channel = 'TC' OR s.order_detail_id IS NOT NULL)),
p AS (SELECT shop_id, tag, count(*) AS paid_lines FROM
        (SELECT shop_id, channel AS tag FROM v UNION ALL SELECT shop_id, 'all' FROM v) GROUP BY ALL)
SELECT a.shop_id, a.tag, mean_minutes, refunded_amount, successes, coalesce(paid_lines, 0) AS paid_lines,
       CASE WHEN coalesce(paid_lines, 0) = 0 THEN 0.0
            ELSE CAST((CAST(successes AS HUGEINT) * 20000 + paid_lines) // (2 * paid_lines) AS DOUBLE) / 10000 END AS refund_rate
FROM a LEFT JOIN p ON p.shop_id = a.shop_id AND p.tag = a.tag
"""


_PAYING_KINDS = f"""
fd AS (SELECT shop_id, tag, buyer_id, min(day) AS first_day FROM ds WHERE buyer_id IS NOT NULL GROUP BY ALL),
pk AS (SELECT d.*, fd.first_day {RANGE} AS is_new
       FROM ds d JOIN fd ON fd.shop_id = d.shop_id AND fd.tag = d.tag AND fd.buyer_id = d.buyer_id
       WHERE d.buyer_id IS NOT NULL AND d.day {RANGE})"""

CUSTOMER_OVERVIEW_SQL = _with_summaries(f"""
, {_PAYING_KINDS},
a AS (SELECT shop_id, tag, count(DISTINCT buyer_id) AS ordering_buyers,
             count(DISTINCT buyer_id) FILTER (WHERE is_settled) AS settled_buyers,
             count(DISTINCT buyer_id) FILTER (WHERE is_new) AS new_buyers,
             count(DISTINCT buyer_id) FILTER (WHERE NOT is_new) AS returning_buyers,
             CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(38,2)) AS paid_amount FROM pk GROUP BY ALL)
SELECT shop_id, tag, ordering_buyers, settled_buyers, new_buyers, returning_buyers,
       coalesce(CAST(new_buyers AS DOUBLE) / nullif(ordering_buyers, 0), 0.0) AS new_share,
       coalesce(CAST(returning_buyers AS DOUBLE) / nullif(ordering_buyers, 0), 0.0) AS returning_share, paid_amount,
       coalesce(CAST(paid_amount AS DOUBLE) / nullif(ordering_buyers, 0), 0.0) AS paid_per_ordering_buyer
FROM a
""")

CUSTOMER_MIX_SQL = _with_summaries(f"""
, {_PAYING_KINDS}
SELECT shop_id, tag, CASE WHEN is_new THEN 'new' ELSE 'returning' END AS kind, count(DISTINCT buyer_id) AS settled_buyers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS settled_amount
FROM pk WHERE is_settled GROUP BY ALL
""")

TRAFFIC_BOARD_SQL = _with_summaries(f"""
, pv AS (SELECT shop_id, day, {VISITOR} AS visitor, sum(pv) AS pv, sum(dwell_seconds) AS dwell FROM vs
         WHERE source = 'H5' AND day {RANGE} GROUP BY ALL),
t AS (SELECT shop_id, day, sum(pv) AS pv, count(*) AS uv, sum(dwell) AS dw FROM pv GROUP BY ALL),
b AS (SELECT shop_id, day, count(DISTINCT buyer_id) AS ob FROM ds WHERE tag = 'ALL' AND day {RANGE} GROUP BY ALL)
SELECT t.shop_id, t.day, t.pv, t.uv, t.dw / t.uv AS dwell_per_uv, CAST(t.pv AS DOUBLE) / t.uv AS pv_per_uv,
       coalesce(b.ob, 0) AS ordering_buyers, CAST(coalesce(b.ob, 0) AS DOUBLE) / t.uv AS ordering_buyers_per_uv
FROM t LEFT JOIN b USING (shop_id, day)
""")

SKU_TRAFFIC_TREND_SQL = f"""
WITH c AS (SELECT * FROM ({CLICK_FACT_SQL}) WHERE sku_id IS NOT NULL AND day {RANGE}),
v AS (SELECT shop_id, sku_id, day, visitor,
             coalesce(CAST(epoch_us(max(time_in) FILTER (WHERE page_type = 'goods'))
                           - epoch_us(min(time_in) FILTER (WHERE page_type = 'goods')) AS DOUBLE) / 1e6, 0.0) AS gd,
             coalesce(max(time_in) FILTER (WHERE page_type = 'goods') = max(time_in), false) AS ex
      FROM c GROUP BY ALL)
SELECT shop_id, sku_id, day, count(*) AS uv, CAST(sum(CASE WHEN ex THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS exits_per_uv,
       sum(gd) / count(*) AS dwell_per_uv
FROM v GROUP BY ALL
"""

SKU_SOURCE_MIX_SQL = _with_summaries(f"""
, v AS (SELECT shop_id, sku_id, source, sum(pv) AS pv, count(DISTINCT {VISITOR}) AS uv FROM vs
        WHERE sku_id IS NOT NULL AND day {RANGE} GROUP BY ALL),
s AS (SELECT shop_id, sku_id, sum(paid_amount) AS pa, sum(settled_qty) AS sq FROM ss
      WHERE tag = 'ALL' AND sku_id IS NOT NULL AND day {RANGE} GROUP BY ALL)
SELECT v.shop_id, v.sku_id, v.source, v.pv, v.uv, CAST(coalesce(s.pa, 0) AS DECIMAL(38,2)) AS sku_paid_amount,
       CAST(coalesce(s.sq, 0) AS DECIMAL(38,8)) AS sku_settled_qty
FROM v LEFT JOIN s USING (shop_id, sku_id)
""")

STOCK_FLOW_BOARD_SQL = f"""
WITH b AS ({current('outbound_bills', 'id')}),
l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC) AS rn
                                 FROM outbound_bill_lines) WHERE rn = 1),
j AS (SELECT b.shop_id, {utc_date('l.create_time')} AS day, l.item_name, b.warehouse_name, b.type IN (9, 10) AS ret,
             coalesce(l.real_outbound_num, 0) AS q
      FROM l JOIN b ON b.id = l.outbound_bill_id WHERE b.status <> 3 AND {utc_date('l.create_time')} {RANGE}),
k AS (SELECT shop_id, day, 'item' AS dim, item_name AS name, ret, q FROM j
      UNION ALL SELECT shop_id, day, 'warehouse', warehouse_name, ret, q FROM j)
SELECT shop_id, day, dim, name, CAST(coalesce(sum(q) FILTER (WHERE ret), 0) AS DECIMAL(38,8)) AS in_qty,
       CAST(coalesce(sum(q) FILTER (WHERE NOT ret), 0) AS DECIMAL(38,8)) AS out_qty
FROM k GROUP BY ALL
"""


REFUND_BOARD_SQL = _with_summaries(f"""
, d AS (SELECT shop_id, tag, day, sum(lines) AS settled_lines FROM ds WHERE is_settled AND day {RANGE} GROUP BY ALL),
r AS (SELECT shop_id, tag, refund_day AS day, sum(refunded_amount) AS refunded_amount, sum(successes) AS successes
      FROM rs WHERE refund_day {RANGE} GROUP BY ALL),
cr AS ({current('refund_requests', 'id')}),
ok AS (SELECT DISTINCT refund_id, shop_id, group_leader_shop_id, channel, refund_day AS day
       FROM ({REFUND_FACT_SQL}) WHERE refund_status = 6),
m AS (SELECT ok.*, CAST(epoch_us(coalesce(cr.modify_time, cr.create_time)) - epoch_us(cr.create_time) AS DOUBLE) / 1e6 / 60.0
                   AS minutes FROM ok LEFT JOIN cr ON cr.id = ok.refund_id),
hv AS (SELECT shop_id, 'ALL' AS tag, day, minutes FROM m
       UNION ALL SELECT shop_id, channel, day, minutes FROM m WHERE channel IN ('TC', 'TB')
       UNION ALL SELECT group_leader_shop_id, 'TG', day, minutes FROM m WHERE channel = 'TG'),
h AS (SELECT shop_id, tag, day, avg(minutes) AS mm FROM hv WHERE day {RANGE} GROUP BY ALL),
k AS (SELECT coalesce(d.shop_id, r.shop_id) AS shop_id, coalesce(d.tag, r.tag) AS tag, coalesce(d.day, r.day) AS day,
             coalesce(settled_lines, 0) AS settled_lines, CAST(coalesce(refunded_amount, 0) AS DECIMAL(38,2)) AS refunded_amount,
             coalesce(successes, 0) AS successes
      FROM d FULL JOIN r ON d.shop_id IS NOT DISTINCT FROM r.shop_id AND d.tag = r.tag AND d.day = r.day)
SELECT k.shop_id, k.tag, k.day, settled_lines, coalesce(h.mm, 0.0) AS mean_minutes, refunded_amount, successes,
       coalesce(CAST(successes AS DOUBLE) / nullif(settled_lines, 0), 0.0) AS refund_rate
FROM k LEFT JOIN h ON h.shop_id IS NOT DISTINCT FROM k.shop_id AND h.tag = k.tag AND h.day = k.day
""")

PRODUCT_TREND_SQL = _with_summaries(f"""
, ih AS ({ITEM_HISTORY_SQL}),
lst AS (SELECT shop_id, unnest(generate_series(greatest(valid_from, DATE '2026-03-05'), least(valid_to, DATE '2026-03-25'),
                                               INTERVAL 1 DAY))::DATE AS day, item_id
        FROM ih WHERE status = 4 AND valid_from <= DATE '2026-03-25' AND valid_to >= DATE '2026-03-05'),
li AS (SELECT shop_id, day, count(DISTINCT item_id) AS listed_items FROM lst GROUP BY ALL),
s AS (SELECT shop_id, day, count(DISTINCT sku_id) FILTER (WHERE paid_amount > 0) AS paid_skus, sum(lines) AS lines,
             sum(qty) AS ordered_qty, sum(settled_qty) AS settled_qty, sum(paid_amount) AS paid
      FROM ss WHERE tag = 'ALL' AND day {RANGE} GROUP BY ALL),
b AS (SELECT shop_id, day, count(DISTINCT buyer_id) AS paying_buyers FROM ds WHERE tag = 'ALL' AND paid = 2 AND day {RANGE} GROUP BY ALL),
r AS (SELECT shop_id, refund_day AS day, sum(refunded_amount) AS refunded FROM rs WHERE tag = 'ALL' AND refund_day {RANGE} GROUP BY ALL),
f AS (SELECT shop_id, order_day AS day, sum(freight) AS fr FROM fs WHERE tag = 'ALL' AND order_day {RANGE} GROUP BY ALL),
u AS (SELECT shop_id, day, count(DISTINCT user_id) AS pu FROM ({CLICK_FACT_SQL})
      WHERE page_type = 'goods' AND NOT (user_id IS NULL OR trim(user_id) = '') AND day {RANGE} GROUP BY ALL),
k AS (SELECT shop_id, day FROM s UNION SELECT shop_id, day FROM b UNION SELECT shop_id, day FROM r UNION SELECT shop_id, day FROM f)
SELECT k.shop_id, k.day, coalesce(listed_items, 0) AS listed_items, coalesce(paid_skus, 0) AS paid_skus,
       coalesce(paying_buyers, 0) AS paying_buyers, coalesce(lines, 0) AS lines,
       CAST(coalesce(ordered_qty, 0) AS DECIMAL(38,8)) AS ordered_qty, CAST(coalesce(settled_qty, 0) AS DECIMAL(38,8)) AS settled_qty,
       CAST(coalesce(paid, 0) - coalesce(refunded, 0) + coalesce(fr, 0) AS DECIMAL(38,2)) AS net_amount,
       coalesce(CAST(coalesce(paying_buyers, 0) AS DOUBLE) / nullif(coalesce(pu, 0), 0), 0.0) AS buyers_per_page_user
FROM k LEFT JOIN s ON s.shop_id IS NOT DISTINCT FROM k.shop_id AND s.day = k.day
LEFT JOIN b ON b.shop_id IS NOT DISTINCT FROM k.shop_id AND b.day = k.day
LEFT JOIN r ON r.shop_id IS NOT DISTINCT FROM k.shop_id AND r.day = k.day
LEFT JOIN f ON f.shop_id IS NOT DISTINCT FROM k.shop_id AND f.day = k.day
LEFT JOIN li ON li.shop_id = k.shop_id AND li.day = k.day
LEFT JOIN u ON u.shop_id = k.shop_id AND u.day = k.day
""")

ORACLE_SQL = {
    "order_lines_v1": ORDER_LINES_V1_SQL,
    "shipment_lines_v1": SHIPMENT_LINES_V1_SQL,
    "refund_fact": REFUND_FACT_SQL,
    "category_paths": CATEGORY_PATHS_SQL,
    "sku_units": SKU_UNITS_SQL,
    "newest_items": NEWEST_ITEMS_SQL,
    "top_products_by_sales": TOP_PRODUCTS_BY_SALES_SQL,
    "orders_by_status": ORDERS_BY_STATUS_SQL,
    "payments_by_hour": PAYMENTS_BY_HOUR_SQL,
    "shop_census": SHOP_CENSUS_SQL,
    "shops_by_province": SHOPS_BY_PROVINCE_SQL,
    "sku_payment_funnel": SKU_PAYMENT_FUNNEL_SQL,
    "history_as_of": HISTORY_AS_OF_SQL,
    "order_fact": ORDER_FACT_SQL,
    "shipment_fact": SHIPMENT_FACT_SQL,
    "item_dim": ITEM_DIM_SQL,
    "sku_dim": SKU_DIM_SQL,
    "order_history": ORDER_HISTORY_SQL,
    "scan_period": SCAN_PERIOD_SQL,
    "platform_totals": PLATFORM_TOTALS_SQL,
    "top_shops": TOP_SHOPS_SQL,
    "shop_refund_exposure": SHOP_REFUND_EXPOSURE_SQL,
    "items_by_category_level": ITEMS_BY_CATEGORY_LEVEL_SQL,
    "shop_assortment": SHOP_ASSORTMENT_SQL,
    "shops_by_category": SHOPS_BY_CATEGORY_SQL,
    "shop_category_census": SHOP_CATEGORY_CENSUS_SQL,
    "category_census": CATEGORY_CENSUS_SQL,
    "orders_by_industry": ORDERS_BY_INDUSTRY_SQL,
    "payments_by_source": PAYMENTS_BY_SOURCE_SQL,
    "product_catalog_sales": PRODUCT_CATALOG_SALES_SQL,
    "click_fact": CLICK_FACT_SQL,
    "geolocate_ips": GEOLOCATE_IPS_SQL,
    "visitor_last_event": VISITOR_LAST_EVENT_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "product_overview": PRODUCT_OVERVIEW_SQL,
    "purchase_report": PURCHASE_REPORT_SQL,
    "customer_report": CUSTOMER_REPORT_SQL,
    "refund_reasons": REFUND_REASONS_SQL,
    "sku_traffic": SKU_TRAFFIC_SQL,
    "traffic_report": TRAFFIC_REPORT_SQL,
    "sku_report": SKU_REPORT_SQL,
    "overview": OVERVIEW_SQL,
    "trade_summary": TRADE_SUMMARY_SQL,
    "refund_share": REFUND_SHARE_SQL,
    "income_mix": INCOME_MIX_SQL,
    "new_vs_returning": NEW_VS_RETURNING_SQL,
    "top_buyers": TOP_BUYERS_SQL,
    "trade_board": TRADE_BOARD_SQL,
    "wholesale_summary": WHOLESALE_SUMMARY_SQL,
    "group_buy_board": GROUP_BUY_BOARD_SQL,
    "purchases_by": PURCHASES_BY_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "refund_reason_board": REFUND_REASON_BOARD_SQL,
    "top_products_by_profit": TOP_PRODUCTS_BY_PROFIT_SQL,
    "deal_report": DEAL_REPORT_SQL,
    "refund_skus": REFUND_SKUS_SQL,
    "trade_funnel": TRADE_FUNNEL_SQL,
    "retail_summary": RETAIL_SUMMARY_SQL,
    "sku_detail": SKU_DETAIL_SQL,
    "sku_sales_trend": SKU_SALES_TREND_SQL,
    "product_sales_refunds": PRODUCT_SALES_REFUNDS_SQL,
    "refund_sku_board": REFUND_SKU_BOARD_SQL,
    "traffic_trend": TRAFFIC_TREND_SQL,
    "order_line_history": ORDER_LINE_HISTORY_SQL,
    "refund_history": REFUND_HISTORY_SQL,
    "refund_line_history": REFUND_LINE_HISTORY_SQL,
    "shipment_history": SHIPMENT_HISTORY_SQL,
    "shipment_line_history": SHIPMENT_LINE_HISTORY_SQL,
    "item_history": ITEM_HISTORY_SQL,
    "product_funnel": PRODUCT_FUNNEL_SQL,
    "stock_flow_report": STOCK_FLOW_REPORT_SQL,
    "refund_report": REFUND_REPORT_SQL,
    "customer_overview": CUSTOMER_OVERVIEW_SQL,
    "customer_mix": CUSTOMER_MIX_SQL,
    "traffic_board": TRAFFIC_BOARD_SQL,
    "sku_traffic_trend": SKU_TRAFFIC_TREND_SQL,
    "sku_source_mix": SKU_SOURCE_MIX_SQL,
    "stock_flow_board": STOCK_FLOW_BOARD_SQL,
    "refund_board": REFUND_BOARD_SQL,
    "product_trend": PRODUCT_TREND_SQL,
}
