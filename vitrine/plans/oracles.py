"""Reference SQL (DuckDB dialect) stating what some queries return.

The SQL runs over the landing tables registered as views under their own
names, in the UTC time zone. It is an independent statement of each query's
result, used by the tests to check the Spark plans; it shares no code with
them. Shared steps are written once as common table expressions below, each
named for what it computes; a file's first line ``-- uses: a, b`` names the
ones it needs, and ``{kept:<filter>:<delay>}`` stands for the sales events
kept by the late-event rule (``kept_events``).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# ISO-8601 text accepted as a time: date, optional time, fraction and zone.
ISO_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def iso_ts(col: str) -> str:
    """SQL expression: zone-less UTC timestamp of ISO text, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{ISO_PATTERN}') "
        f"THEN CAST(TRY_CAST({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END)"
    )


def iso_date(col: str) -> str:
    return f"CAST({iso_ts(col)} AS DATE)"


def date_key(d: str) -> str:
    return f"CAST(strftime({d}, '%Y%m%d') AS INTEGER)"


def round_ratio(n: str, d: str, mult: int) -> str:
    """round_half_away(n * mult / d) / 100 on whole numbers; NULL when d is 0 or NULL."""
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"CAST(sign(({n})) * sign(({d})) * ((2 * abs(CAST(({n}) AS HUGEINT)) * {mult} + abs(({d}))) // (2 * abs(({d})))) AS DECIMAL(38,0)) / 100 END)"
    )


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS BIGINT)"


CTE = {}

CTE["latest_catalog"] = """
latest_catalog AS (
  SELECT * FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _row_pos DESC) = 1
)"""

CTE["calendar"] = f"""
business_dates AS (
  SELECT {iso_date('sale_date')} AS d FROM checkouts
  UNION ALL SELECT {iso_date('predicted_delivery')} FROM checkouts
  UNION ALL SELECT {iso_date('delivered_at')} FROM checkouts
  UNION ALL SELECT {iso_date('updated_at')} FROM stock_readings
  UNION ALL SELECT {iso_date('distribution_date')} FROM relocations
  UNION ALL SELECT {iso_date('entry_date')} FROM goods_receipts
),
calendar AS (
  SELECT {date_key('d')} AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
         CAST(weekofyear(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day,
         CAST(isodow(d) AS INTEGER) AS weekday, isodow(d) >= 5 AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM business_dates)
)"""

SALE_LINE_SELECT = f"""
  SELECT s.id AS sale_id, s.line_no,
         {date_key(iso_date('s.sale_date'))} AS date_key,
         s.store_id, s.client_id AS customer_id, s.it.product_id AS product_id, s.it.quantity AS quantity,
         COALESCE(CAST(s.it.unit_price AS DECIMAL(20,2)), CAST(c.sale_price AS DECIMAL(10,2))) AS unit_price,
         COALESCE(CAST(s.it.total_price AS DECIMAL(20,2)), CAST(c.cost_price AS DECIMAL(10,2))) AS unit_cost,
         s._ingested_at, c.id IS NOT NULL AS known_product
  FROM (SELECT x.*, CASE WHEN x.line_no IS NULL THEN NULL ELSE x.items[x.line_no] END AS it
        FROM (SELECT *, unnest(CASE WHEN len(items) > 0 THEN range(1, len(items) + 1) ELSE [NULL] END) AS line_no
              FROM {{source}}) x) s
  LEFT JOIN latest_catalog c ON c.id = s.it.product_id"""

SALE_MEASURES = """
  SELECT *, CAST(revenue_raw AS DECIMAL(20,2)) AS revenue, CAST(cost_raw AS DECIMAL(20,2)) AS cost,
         CAST(revenue_raw - cost_raw AS DECIMAL(20,2)) AS profit
  FROM (SELECT *, quantity * unit_price AS revenue_raw, quantity * unit_cost AS cost_raw FROM {source})"""

CTE["current_sales"] = """
current_sales AS (
  SELECT * FROM checkouts QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) = 1
)"""

CTE["current_sale_lines"] = f"""
current_sale_items AS ({SALE_LINE_SELECT.replace('{source}', 'current_sales')}
),
current_sale_lines AS ({SALE_MEASURES.replace('{source}', 'current_sale_items')}
)"""

CTE["accepted_sales"] = f"""
all_sale_items AS ({SALE_LINE_SELECT.replace('{source}', '(SELECT DISTINCT * FROM checkouts)')}
),
all_sale_lines AS ({SALE_MEASURES.replace('{source}', 'all_sale_items')}
),
checked_sale_lines AS (
  SELECT l.*, _ingested_at AS loaded_at,
         CASE WHEN revenue > 0 THEN {round_ratio(cents('profit'), cents('revenue'), 100)} END AS margin2
  FROM all_sale_lines l
),
accepted_versions AS (
  SELECT * FROM checked_sale_lines
  WHERE date_key IN (SELECT date_key FROM calendar)
    AND store_id IN (SELECT id FROM shops) AND customer_id IN (SELECT id FROM shoppers) AND known_product
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND revenue IS NOT NULL AND unit_cost IS NOT NULL
    AND cost IS NOT NULL AND profit IS NOT NULL
    AND abs(unit_price) < 100000000 AND abs(revenue) < 100000000 AND abs(unit_cost) < 100000000
    AND abs(cost) < 100000000 AND abs(profit) < 100000000
    AND (margin2 IS NULL OR abs(margin2) < 1000)
),
accepted_sales AS (
  SELECT sale_id, line_no, date_key, store_id, customer_id, product_id, quantity,
         CAST(unit_price AS DECIMAL(10,2)) AS unit_price, CAST(revenue AS DECIMAL(10,2)) AS revenue,
         CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost, CAST(cost AS DECIMAL(10,2)) AS cost,
         CAST(profit AS DECIMAL(10,2)) AS profit, CAST(margin2 AS DECIMAL(5,2)) AS margin, loaded_at,
         min(CAST(loaded_at AS DATE)) OVER (PARTITION BY sale_id, line_no) AS first_day
  FROM accepted_versions
  QUALIFY row_number() OVER (PARTITION BY sale_id, line_no ORDER BY loaded_at DESC) = 1
)"""


CTE["warehouse_stores"] = """
warehouse_stores AS (
  SELECT row_number() OVER (ORDER BY first_day, id) AS store_sk, id AS store_id, store_name, store_address, loaded_at
  FROM (
    SELECT id, name AS store_name, address AS store_address, _ingested_at AS loaded_at,
           min(CAST(_ingested_at AS DATE)) OVER (PARTITION BY id) AS first_day
    FROM shops
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(_ingested_at AS DATE) DESC, _row_pos DESC) = 1
  )
)"""

CTE["warehouse_products"] = """
one_group AS (
  SELECT id, min({'n': name, 'd': description}) AS g FROM product_groups GROUP BY id
),
warehouse_products AS (
  SELECT row_number() OVER (ORDER BY first_day, p.id) AS product_sk, p.id AS product_id, p.name AS product_name,
         p.description AS product_description, p.category_id, g.g.n AS category_name, g.g.d AS category_description,
         CAST(p.sale_price AS DECIMAL(10,2)) AS sale_price, CAST(p.cost_price AS DECIMAL(10,2)) AS cost_price,
         p.active, p.first_loaded AS loaded_at
  FROM (
    SELECT *, min(CAST(_ingested_at AS DATE)) OVER (PARTITION BY id) AS first_day,
           first(_ingested_at ORDER BY CAST(_ingested_at AS DATE), _row_pos DESC) OVER (PARTITION BY id) AS first_loaded
    FROM product_catalog
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(_ingested_at AS DATE) DESC, _row_pos DESC) = 1
  ) p LEFT JOIN one_group g ON g.id = p.category_id
)"""

CTE["warehouse_stock"] = f"""
current_readings AS (
  SELECT * FROM stock_readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _row_pos DESC) = 1
),
day_versions AS (
  SELECT v.id AS stock_id, v.store_id, v.product_id, {date_key(iso_date('v.updated_at'))} AS date_key,
         v.quantity AS closing_qty, CAST(v.quantity * CAST(c.cost_price AS DECIMAL(10,2)) AS DECIMAL(10,2)) AS closing_value,
         CAST(c.cost_price AS DECIMAL(10,2)) AS cost, v._ingested_at AS loaded_at, v._row_pos, c.id IS NOT NULL AS known_product
  FROM stock_readings v LEFT JOIN latest_catalog c ON c.id = v.product_id
  QUALIFY row_number() OVER (PARTITION BY v.id, CAST(v._ingested_at AS DATE) ORDER BY v._ingested_at DESC, v._row_pos DESC) = 1
),
quantity_before AS (
  SELECT v.stock_id, v._row_pos, arg_max({{'quantity': r.quantity}}, r._row_pos).quantity AS prev
  FROM day_versions v JOIN current_readings r
    ON r.store_id = v.store_id AND r.product_id = v.product_id AND r.id <> v.stock_id AND r._row_pos < v._row_pos
  GROUP BY v.stock_id, v._row_pos
),
accepted_stock AS (
  SELECT d.*, CAST(COALESCE(prev, 0) AS INTEGER) AS opening_qty, CAST(COALESCE(greatest(closing_qty - prev, 0), 0) AS INTEGER) AS inflow,
         CAST(COALESCE(greatest(prev - closing_qty, 0), 0) AS INTEGER) AS outflow, CAST(COALESCE(prev, 0) * cost AS DECIMAL(10,2)) AS opening_value,
         min(CAST(d.loaded_at AS DATE)) OVER (PARTITION BY d.stock_id) AS first_day
  FROM day_versions d LEFT JOIN quantity_before b ON b.stock_id = d.stock_id AND b._row_pos = d._row_pos
  WHERE d.date_key IS NOT NULL AND d.store_id IN (SELECT id FROM shops) AND d.known_product
    AND d.closing_qty IS NOT NULL AND d.closing_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.stock_id ORDER BY d.loaded_at DESC, d._row_pos DESC) = 1
),
warehouse_stock AS (
  SELECT row_number() OVER (ORDER BY first_day, stock_id) AS stock_sk, stock_id, store_id, product_id, date_key,
         opening_qty, closing_qty, inflow, outflow, opening_value, closing_value, loaded_at
  FROM accepted_stock
)"""


CTE["sales_days"] = """
sales_days AS (
  SELECT s.*, c.full_date AS day, c.year, c.week, c.weekday, c.is_weekend
  FROM accepted_sales s JOIN calendar c ON c.date_key = s.date_key
)"""

CTE["warehouse_customers"] = """
warehouse_customers AS (
  SELECT id AS customer_id,
         CASE length(cpf_cnpj) WHEN 11 THEN 'Pessoa Física' WHEN 14 THEN 'Pessoa Jurídica' ELSE 'Não Classificado' END AS customer_type
  FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(_ingested_at AS DATE) DESC, _row_pos DESC) = 1
)"""

CTE["transfer_lines"] = f"""
transfer_lines AS (
  SELECT id AS transfer_id, line_no, from_store_id, to_store_id, {date_key(iso_date('distribution_date'))} AS date_key,
         CASE WHEN line_no IS NOT NULL THEN items[line_no].product_id END AS product_id,
         CASE WHEN line_no IS NOT NULL THEN items[line_no].quantity END AS quantity, status
  FROM (SELECT *, unnest(CASE WHEN len(items) > 0 THEN range(1, len(items) + 1) ELSE [NULL] END) AS line_no FROM relocations)
)"""

CTE["receipts"] = f"""
receipts AS (
  SELECT *, {iso_date('entry_date')} AS entry_day FROM (SELECT DISTINCT * FROM goods_receipts)
)"""


CTE["daily_snapshot"] = f"""
snapshot_readings AS (
  SELECT r.id, r.store_id, r.product_id, r.quantity, {iso_ts('r.updated_at')} AS ts,
         CAST(c.cost_price AS DECIMAL(10,2)) AS avg_cost
  FROM (SELECT * FROM stock_readings
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _row_pos DESC) = 1) r
  JOIN latest_catalog c ON c.id = r.product_id
  WHERE r.store_id IS NOT NULL AND r.quantity IS NOT NULL AND {iso_ts('r.updated_at')} IS NOT NULL
),
daily_last AS (
  SELECT store_id, product_id, CAST(ts AS DATE) AS day, quantity, avg_cost FROM snapshot_readings
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id, CAST(ts AS DATE) ORDER BY ts DESC, id DESC) = 1
),
snapshot_grid AS (
  SELECT p.store_id, p.product_id, CAST(g.d AS DATE) AS snapshot_date
  FROM (SELECT store_id, product_id, min(day) AS first_day FROM daily_last GROUP BY 1, 2) p
  JOIN (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM daily_last) g ON CAST(g.d AS DATE) >= p.first_day
),
snapshot_closing AS (
  SELECT g.snapshot_date, g.store_id, g.product_id, l.quantity AS closing_qty, l.avg_cost,
         CAST(l.quantity * l.avg_cost AS DECIMAL(20,2)) AS closing_value
  FROM snapshot_grid g ASOF JOIN daily_last l
    ON l.store_id = g.store_id AND l.product_id = g.product_id AND g.snapshot_date >= l.day
),
daily_snapshot AS (
  SELECT snapshot_date, store_id, product_id, opening_qty, closing_qty,
         CAST(greatest(closing_qty - opening_qty, 0) AS INTEGER) AS inflow,
         CAST(greatest(opening_qty - closing_qty, 0) AS INTEGER) AS outflow,
         opening_value, closing_value, avg_cost
  FROM (SELECT *, CAST(COALESCE(lag(closing_qty) OVER w, 0) AS INTEGER) AS opening_qty,
               CAST(COALESCE(lag(closing_value) OVER w, 0) AS DECIMAL(20,2)) AS opening_value
        FROM snapshot_closing WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_date))
)"""


CTE["warehouse_sales_keys"] = """
warehouse_sales_keys AS (
  SELECT row_number() OVER (ORDER BY first_day, sale_id, line_no) AS sale_sk, * FROM accepted_sales
)"""

CTE["first_landed_sales"] = f"""
first_landed_sales AS (
  SELECT *, {iso_ts('sale_date')} AS sale_time FROM checkouts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at) = 1
)"""


def kept_events(filter_sql: str, delay: str) -> str:
    """Events landed no earlier than the latest event time landed strictly before, minus a delay."""
    return f"""
  SELECT e.* FROM (SELECT * FROM first_landed_sales WHERE sale_time IS NOT NULL AND {filter_sql}) e
  LEFT JOIN (
    SELECT _ingested_at, max(m) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM (SELECT _ingested_at, max(sale_time) AS m FROM first_landed_sales
          WHERE sale_time IS NOT NULL AND {filter_sql} GROUP BY 1)
  ) b ON b._ingested_at = e._ingested_at
  WHERE b.seen IS NULL OR e.sale_time >= b.seen - INTERVAL {delay}"""


def with_ctes(names: list[str], body: str) -> str:
    return "WITH " + ",".join(CTE[n] for n in names) + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        text = path.read_text()
        first = text.splitlines()[0]
        needs = [n.strip() for n in first.removeprefix("-- uses:").split(",") if n.strip()] if first.startswith("-- uses:") else []
        text = re.sub(r"\{kept:([^:}]*):([^}]*)\}", lambda m: kept_events(m.group(1), m.group(2)), text)
        out[path.stem] = with_ctes(needs, text) if needs else text
    return out
