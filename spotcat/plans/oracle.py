"""The pipeline and its main reports stated in DuckDB SQL, to test the Spark plans against.

The SQL reads the six source tables as views of the same names. ``PIPELINE_SQL``
is a chain of common table expressions (landed rows, raw tables, staging
tables, catalogs); each query's SQL appends its own final SELECT to it.
"""

from __future__ import annotations

PIPELINE_SQL = r"""
WITH
aws_checked AS (
  SELECT
    AvailabilityZone AS az, InstanceType AS instance_type, ProductDescription AS prod_desc,
    CASE WHEN regexp_full_match(SpotPrice, '[0-9]+(\.[0-9]{1,6})?')
         THEN try_cast(SpotPrice AS DECIMAL(18,6)) END AS spot_price,
    regexp_full_match(Timestamp,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
      AS ts_ok,
    try_cast(regexp_extract(Timestamp, '^([0-9-]+)T', 1) || ' ' ||
             regexp_extract(Timestamp, 'T([0-9:]+(\.[0-9]+)?)', 1) AS TIMESTAMP) AS wall,
    CASE WHEN right(Timestamp, 1) = 'Z' THEN 0
         ELSE (CASE WHEN substr(Timestamp, -6, 1) = '-' THEN -1 ELSE 1 END)
              * (try_cast(substr(Timestamp, -5, 2) AS INT) * 60
                 + try_cast(substr(Timestamp, -2, 2) AS INT)) END AS offset_min,
    'spot_prices_' || AvailabilityZone || '_' || strftime(timezone('UTC', window_start), '%Y-%m')
      || '_' || strftime(timezone('UTC', window_end), '%Y-%m') AS batch,
    pull_id, fetched_at, window_start, SpotPrice, Timestamp
  FROM aws_spot_history
),
aws_parsed AS (
  SELECT *, CASE WHEN ts_ok AND wall IS NOT NULL AND offset_min IS NOT NULL
                 THEN wall - to_minutes(offset_min) END AS instant
  FROM aws_checked
),
aws_valid AS (
  SELECT az, instance_type, prod_desc, spot_price,
         instant AS time_stamp, 'AWS' AS provider, batch, pull_id, fetched_at
  FROM aws_parsed
  WHERE az IS NOT NULL AND instance_type IS NOT NULL AND prod_desc IS NOT NULL
    AND SpotPrice IS NOT NULL AND Timestamp IS NOT NULL
    AND strlen(az) <= 100 AND strlen(instance_type) <= 100 AND strlen(prod_desc) <= 100
    AND spot_price IS NOT NULL AND instant IS NOT NULL
),
aws_landed AS (
  SELECT v.* FROM aws_valid v
  JOIN (SELECT batch, arg_max(pull_id, (fetched_at, pull_id)) AS pull_id
        FROM aws_checked GROUP BY batch) l USING (batch, pull_id)
),
pages AS (
  SELECT * FROM azure_price_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
items AS (
  SELECT fetch_id, fetched_at, region, sku, unnest(Items) AS it FROM pages
),
azure_valid AS (
  SELECT it.armRegionName AS az, it.armSkuName AS instance_type, it.productName AS prod_desc,
         it.retailPrice AS spot_price, timezone('UTC', fetched_at) AS time_stamp,
         'Azure' AS provider, fetch_id,
         'spot_prices_' || sku || '_' || region || '_' || CAST(epoch(fetched_at)::BIGINT AS VARCHAR)
           AS batch, fetched_at
  FROM items
  WHERE it.type = 'Consumption' AND contains(it.meterName, 'Spot')
    AND it.armSkuName IS NOT NULL AND it.armRegionName IS NOT NULL
    AND it.productName IS NOT NULL AND it.retailPrice IS NOT NULL
    AND strlen(it.armSkuName) <= 100 AND strlen(it.armRegionName) <= 100
    AND strlen(it.productName) <= 100
),
legacy AS (
  SELECT az, instance_type, prod_desc, CAST(spot_price AS DECIMAL(18,6)) AS spot_price,
         try_cast(time_stamp AS TIMESTAMP) AS time_stamp, provider
  FROM raw_spot_prices
  WHERE regexp_full_match(time_stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_cast(time_stamp AS TIMESTAMP) IS NOT NULL
),
incoming AS (
  SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider FROM aws_landed
  UNION ALL
  SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider FROM azure_valid
),
raw_spot AS (
  SELECT * FROM legacy
  UNION ALL
  SELECT i.* FROM incoming i
  WHERE NOT EXISTS (SELECT 1 FROM legacy s WHERE s.provider = i.provider AND s.az = i.az
                    AND s.instance_type = i.instance_type AND s.prod_desc = i.prod_desc
                    AND s.time_stamp = i.time_stamp)
),
aws_specs AS (
  SELECT InstanceType AS instance_type, FreeTierEligible AS free_tier,
         ProcessorInfo.SupportedArchitectures[1] AS architecture,
         ProcessorInfo.SustainedClockSpeedInGhz AS cpu_speed, VCpuInfo.DefaultVCpus AS vpc,
         MemoryInfo.SizeInMiB AS memory, 'AWS' AS provider, timezone('UTC', snapshot_at) AS snapshot_at
  FROM aws_instance_types
  WHERE InstanceType IS NOT NULL AND FreeTierEligible IS NOT NULL
    AND ProcessorInfo.SustainedClockSpeedInGhz IS NOT NULL AND VCpuInfo.DefaultVCpus IS NOT NULL
    AND MemoryInfo.SizeInMiB IS NOT NULL AND snapshot_at IS NOT NULL
    AND strlen(InstanceType) <= 100
),
azure_specs AS (
  SELECT name AS instance_type, CAST(NULL AS BOOLEAN) AS free_tier,
         CAST(NULL AS VARCHAR) AS architecture, CAST(NULL AS DOUBLE) AS cpu_speed,
         numberOfCores AS vpc, memoryInMB AS memory, 'Azure' AS provider,
         timezone('UTC', fetched_at) AS snapshot_at
  FROM azure_vm_sizes
  WHERE location = 'homewest' AND name IS NOT NULL AND numberOfCores IS NOT NULL
    AND memoryInMB IS NOT NULL AND strlen(name) <= 100
),
spec_snapshots AS (SELECT * FROM aws_specs UNION ALL SELECT * FROM azure_specs),
raw_specs AS (
  SELECT instance_type, free_tier, architecture, cpu_speed, vpc, memory, provider
  FROM spec_snapshots
  QUALIFY snapshot_at = min(snapshot_at) OVER (PARTITION BY provider, instance_type)
),
on_demand AS (
  SELECT InstanceType AS instance_type,
         CAST(trim(OnDemandPrice, '$€£¥₣₹') AS DECIMAL(18,6)) AS on_demand_price,
         'AWS' AS provider, list_date
  FROM on_demand_list
  WHERE InstanceType IS NOT NULL AND OnDemandPrice IS NOT NULL AND strlen(InstanceType) <= 100
    AND regexp_full_match(trim(OnDemandPrice, '$€£¥₣₹'), '[0-9]+(\.[0-9]{1,6})?')
),
raw_on_demand AS (
  SELECT instance_type, on_demand_price, provider FROM on_demand
  QUALIFY list_date = min(list_date) OVER (PARTITION BY provider, instance_type)
),
staging_aws_spot AS (SELECT DISTINCT * FROM raw_spot WHERE provider = 'AWS'),
staging_azure_spot AS (SELECT DISTINCT * FROM raw_spot WHERE provider = 'Azure'),
staging_aws_specs AS (SELECT DISTINCT * FROM raw_specs WHERE provider = 'AWS'),
staging_azure_specs AS (SELECT DISTINCT * FROM raw_specs WHERE provider = 'Azure'),
staging_on_demand AS (SELECT DISTINCT * FROM raw_on_demand),
aws_catalog AS (
  SELECT s.instance_type, s.provider, p.vpc, p.cpu_speed, p.memory, s.spot_price, s.time_stamp,
         s.az, s.prod_desc, p.architecture
  FROM staging_aws_spot s LEFT JOIN staging_aws_specs p USING (instance_type)
),
azure_catalog AS (
  SELECT s.instance_type, s.provider, p.vpc, p.memory, s.spot_price, s.time_stamp, s.az,
         s.prod_desc
  FROM staging_azure_spot s LEFT JOIN staging_azure_specs p USING (instance_type)
),
catalog AS (
  SELECT DISTINCT * FROM (
    SELECT instance_type, spot_price, provider, prod_desc, vpc, memory, az, time_stamp
    FROM aws_catalog
    UNION ALL
    SELECT instance_type, spot_price, provider, prod_desc, vpc, memory, az, time_stamp
    FROM azure_catalog)
),
obs AS (
  SELECT DISTINCT provider, az, instance_type, prod_desc, time_stamp, spot_price FROM catalog
),
all_spot AS (
  SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider,
         (fetched_at, pull_id, 0) AS ord FROM aws_valid
  UNION ALL
  SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider,
         (fetched_at, fetch_id, 1) FROM azure_valid
),
svod AS (
  SELECT c.*, o.on_demand_price, o.on_demand_price - c.spot_price AS saving,
         1 - CAST(c.spot_price AS DOUBLE) / nullif(CAST(o.on_demand_price AS DOUBLE), 0)
           AS discount
  FROM aws_catalog c JOIN staging_on_demand o USING (instance_type)
)
"""

_FINAL = {
    "ingest_aws_spot": """
SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider, batch, pull_id
FROM aws_landed""",
    "ingest_azure_spot": """
SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider, fetch_id, batch
FROM azure_valid""",
    "migrate_warehouse_raw": "SELECT * FROM legacy",
    "load_raw_spot_prices": "SELECT * FROM raw_spot",
    "load_raw_tables": "SELECT * FROM raw_spot",
    "load_raw_specs": "SELECT * FROM raw_specs",
    "load_raw_on_demand": "SELECT * FROM raw_on_demand",
    "ingest_aws_specs": "SELECT * FROM aws_specs",
    "ingest_on_demand": "SELECT * FROM on_demand",
    "aws_spot_catalog": "SELECT * FROM aws_catalog",
    "azure_spot_catalog": "SELECT * FROM azure_catalog",
    "build_price_catalog": "SELECT * FROM catalog",
    "spot_vs_on_demand": "SELECT * FROM svod",
    "new_price_rows": """
SELECT i.* FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM legacy s WHERE s.provider = i.provider AND s.az = i.az
                  AND s.instance_type = i.instance_type AND s.prod_desc = i.prod_desc
                  AND s.time_stamp = i.time_stamp)""",
    "discount_by_type": """
SELECT provider, instance_type, count(*) AS observations, min(spot_price) AS min_spot,
       max(spot_price) AS max_spot, CAST(sum(spot_price) AS DOUBLE) / count(*) AS avg_spot,
       CASE WHEN min(on_demand_price) = max(on_demand_price) THEN min(on_demand_price) END
         AS on_demand_price,
       1 - CAST(sum(spot_price) AS DOUBLE) / nullif(CAST(sum(on_demand_price) AS DOUBLE), 0)
         AS mean_discount
FROM svod GROUP BY provider, instance_type""",
    "discount_by_size": """
SELECT provider, vpc, memory, count(DISTINCT instance_type) AS types, count(*) AS observations,
       1 - CAST(sum(spot_price) AS DOUBLE) / nullif(CAST(sum(on_demand_price) AS DOUBLE), 0)
         AS mean_discount
FROM svod WHERE vpc IS NOT NULL AND memory IS NOT NULL GROUP BY provider, vpc, memory""",
    "no_saving_share": """
SELECT provider, instance_type, count(*) AS observations,
       count(*) FILTER (WHERE spot_price >= on_demand_price) AS at_or_above,
       CAST(count(*) FILTER (WHERE spot_price >= on_demand_price) AS DOUBLE) / count(*) AS share
FROM svod GROUP BY provider, instance_type""",
    "monthly_discount_trend": """
SELECT *, mean_discount - lag(mean_discount) OVER (PARTITION BY instance_type ORDER BY month)
         AS change
FROM (SELECT instance_type, strftime(time_stamp, '%Y-%m') AS month, count(*) AS observations,
             1 - CAST(sum(spot_price) AS DOUBLE) / nullif(CAST(sum(on_demand_price) AS DOUBLE), 0)
               AS mean_discount
      FROM svod GROUP BY ALL)""",
    "savings_rollup": """
SELECT CASE grouping(az, instance_type) WHEN 0 THEN 'type' WHEN 1 THEN 'zone' ELSE 'total' END
         AS level, az, instance_type, count(*) AS observations,
       1 - CAST(sum(spot_price) AS DOUBLE) / nullif(CAST(sum(on_demand_price) AS DOUBLE), 0)
         AS mean_discount
FROM svod GROUP BY ROLLUP (az, instance_type)""",
    "conflicting_price_keys": """
SELECT provider, az, instance_type, prod_desc, time_stamp, count(DISTINCT spot_price) AS prices,
       min(spot_price) AS min_price, max(spot_price) AS max_price, count(*) AS rows
FROM raw_spot GROUP BY ALL HAVING count(DISTINCT spot_price) >= 2""",
    "daily_spot_summary": """
SELECT provider, az, instance_type, prod_desc, CAST(time_stamp AS DATE) AS day,
       count(*) AS observations, min(spot_price) AS min_price, max(spot_price) AS max_price,
       CAST(sum(spot_price) AS DOUBLE) / count(*) AS avg_price,
       arg_max(spot_price, (time_stamp, -spot_price)) AS last_price
FROM obs GROUP BY ALL""",
    "price_change_log": """
SELECT provider, az, instance_type, prod_desc, time_stamp, spot_price, prev_time_stamp, prev_price,
       CASE WHEN prev_price <> 0 THEN CAST(spot_price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1
       END AS change
FROM (SELECT *, lag(time_stamp) OVER w AS prev_time_stamp, lag(spot_price) OVER w AS prev_price
      FROM (SELECT provider, az, instance_type, prod_desc, time_stamp,
                   min(spot_price) AS spot_price FROM obs GROUP BY ALL)
      WINDOW w AS (PARTITION BY provider, az, instance_type, prod_desc ORDER BY time_stamp))
WHERE prev_price IS NULL OR spot_price <> prev_price""",
    "latest_spot_price": """
SELECT provider, az, instance_type, prod_desc, max(time_stamp) AS time_stamp,
       arg_max(spot_price, (time_stamp, -spot_price)) AS spot_price,
       CAST(date_diff('second', max(time_stamp), TIMESTAMP '2026-01-01 00:00:00') AS BIGINT)
         AS age_seconds
FROM obs WHERE time_stamp <= TIMESTAMP '2026-01-01 00:00:00' GROUP BY ALL""",
    "stale_series": """
SELECT provider, az, instance_type, prod_desc, max(time_stamp) AS last_seen,
       CAST(floor(epoch(TIMESTAMP '2026-07-01 00:00:00' - max(time_stamp)) / 86400) AS BIGINT)
         AS idle_days
FROM obs WHERE time_stamp <= TIMESTAMP '2026-07-01 00:00:00' GROUP BY ALL
HAVING max(time_stamp) < TIMESTAMP '2026-06-24 00:00:00'""",
    "zone_coverage": """
SELECT o.provider, o.instance_type, count(DISTINCT az) AS zones,
       count(DISTINCT prod_desc) AS products, count(*) AS observations,
       min(time_stamp) AS first_seen, max(time_stamp) AS last_seen,
       bool_or(h.has_spec) AS has_spec
FROM obs o JOIN (SELECT provider, instance_type, bool_or(vpc IS NOT NULL) AS has_spec
                 FROM catalog GROUP BY ALL) h USING (provider, instance_type)
GROUP BY o.provider, o.instance_type""",
    "unmatched_types": """
SELECT s.provider, s.instance_type, s.rows,
       NOT EXISTS (SELECT 1 FROM raw_specs p WHERE p.provider = s.provider
                   AND p.instance_type = s.instance_type) AS no_spec,
       CASE WHEN s.provider = 'AWS' THEN NOT EXISTS (
         SELECT 1 FROM raw_on_demand o WHERE o.instance_type = s.instance_type) END
         AS no_list_price
FROM (SELECT provider, instance_type, count(*) AS rows FROM raw_spot GROUP BY ALL) s
WHERE NOT EXISTS (SELECT 1 FROM raw_specs p WHERE p.provider = s.provider
                  AND p.instance_type = s.instance_type)
   OR (s.provider = 'AWS' AND NOT EXISTS (
         SELECT 1 FROM raw_on_demand o WHERE o.instance_type = s.instance_type))""",
    "batch_labels": """
SELECT 'AWS' AS provider, pull_id AS batch_id,
       'spot_prices_' || min(AvailabilityZone) || '_'
         || strftime(timezone('UTC', min(window_start)), '%Y-%m') || '_'
         || strftime(timezone('UTC', min(window_end)), '%Y-%m') AS batch,
       min(fetched_at) AS fetched_at, count(*) AS rows
FROM aws_spot_history GROUP BY pull_id HAVING min(AvailabilityZone) IS NOT NULL
UNION ALL
SELECT 'Azure', fetch_id,
       'spot_prices_' || min(sku) || '_' || min(region) || '_'
         || CAST(epoch(min(fetched_at))::BIGINT AS VARCHAR),
       min(fetched_at), sum(len(Items))
FROM pages GROUP BY fetch_id""",
    "replay_reference_load": """
SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider FROM (
  SELECT *, min(ord) OVER (PARTITION BY provider, time_stamp) AS first_ord FROM (
    SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider,
           (fetched_at, pull_id, 0) AS ord FROM aws_landed
    UNION ALL
    SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider,
           (fetched_at, fetch_id, 1) FROM azure_valid))
WHERE ord = first_ord""",
    "spot_vs_list_asof": """
SELECT o.instance_type, o.az, o.prod_desc, o.time_stamp, o.spot_price, v.list_date,
       v.on_demand_price,
       1 - CAST(o.spot_price AS DOUBLE) / nullif(CAST(v.on_demand_price AS DOUBLE), 0) AS discount
FROM (SELECT DISTINCT instance_type, az, prod_desc, time_stamp, spot_price
      FROM catalog WHERE provider = 'AWS') o
JOIN (SELECT instance_type, list_date, min(on_demand_price) AS on_demand_price,
             count(DISTINCT on_demand_price) AS prices
      FROM on_demand GROUP BY ALL) v
  ON v.instance_type = o.instance_type
 AND v.list_date = (SELECT max(list_date) FROM on_demand d
                    WHERE d.instance_type = o.instance_type
                      AND d.list_date <= CAST(o.time_stamp AS DATE))
WHERE v.prices = 1""",
}


LINUX = ("((provider = 'AWS' AND prod_desc = 'Linux/UNIX') "
         "OR (provider = 'Azure' AND NOT suffix(prod_desc, ' Windows')))")
SERIES = "provider, az, instance_type, prod_desc"
DISCOUNT = ("1 - CAST(sum(spot_price) AS DOUBLE) / nullif(CAST(sum(on_demand_price) AS DOUBLE), 0)")


def _check_sql(model: str, check: str, columns: list[str], level: str) -> str:
    cols = ", ".join(columns)
    if check == "not_null":
        count = f"(SELECT count(*) FROM {model} WHERE {columns[0]} IS NULL)"
    else:
        present = " AND ".join(f"{c} IS NOT NULL" for c in columns)
        count = (f"(SELECT count(*) FROM (SELECT {cols} FROM {model} WHERE {present} "
                 f"GROUP BY {cols} HAVING count(*) > 1))")
    return (f"SELECT '{MODEL_NAMES[model]}' AS model, '{check}' AS check_name, "
            f"'{','.join(columns)}' AS columns, '{level}' AS level, {count} AS failures")


MODEL_NAMES = {
    "staging_aws_spot": "staging_aws_spot_prices", "staging_azure_spot": "staging_azure_spot_prices",
    "aws_catalog": "prod_aws_spot_catalog", "azure_catalog": "prod_azure_spot_catalog",
    "catalog": "prod_spot_price_catalog", "staging_aws_specs": "staging_aws_spec_info",
    "staging_on_demand": "staging_aws_on_demand_prices",
    "staging_azure_specs": "staging_azure_spec_info",
}


def _quality_report_sql() -> str:
    spot = ["staging_aws_spot", "staging_azure_spot", "aws_catalog", "azure_catalog", "catalog"]
    specs = ["staging_aws_specs", "staging_on_demand", "staging_azure_specs"]
    parts = [_check_sql(m, "not_null", ["time_stamp"], "error") for m in spot]
    for m in specs:
        parts.append(_check_sql(m, "not_null", ["instance_type"], "error"))
        parts.append(_check_sql(m, "unique", ["instance_type"], "error"))
    for m in spot:
        legacy = (["time_stamp", "instance_type", "az"] if m == "staging_aws_spot"
                  else ["time_stamp", "prod_desc", "az"])
        parts.append(_check_sql(m, "unique", legacy, "warn"))
        parts.append(_check_sql(m, "unique", ["provider", "az", "instance_type", "prod_desc",
                                              "time_stamp"], "error"))
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT model, check_name, columns, level, failures, failures > 0 AS should_warn, "
            f"failures > 0 AND level = 'error' AS should_error FROM ({body})")


_MORE = {
    "region_spread": """
SELECT provider, instance_type, prod_desc, day, count(*) AS zones, min(avg_price) AS cheapest,
       max(avg_price) AS dearest, max(avg_price) / nullif(min(avg_price), 0) - 1 AS spread
FROM (SELECT provider, instance_type, prod_desc, CAST(time_stamp AS DATE) AS day, az,
             CAST(sum(spot_price) AS DOUBLE) / count(*) AS avg_price
      FROM obs GROUP BY ALL)
GROUP BY provider, instance_type, prod_desc, day""",
    "ingest_azure_specs": """
SELECT instance_type, vpc, memory, provider, snapshot_at FROM azure_specs""",
    "list_price_changes": """
SELECT instance_type, prev_date AS from_date, list_date AS to_date, prev_price AS from_price,
       on_demand_price AS to_price,
       CAST(on_demand_price AS DOUBLE) / nullif(CAST(prev_price AS DOUBLE), 0) - 1 AS change
FROM (SELECT *, lag(list_date) OVER w AS prev_date, lag(on_demand_price) OVER w AS prev_price,
             lag(prices) OVER w AS prev_prices
      FROM (SELECT instance_type, list_date, min(on_demand_price) AS on_demand_price,
                   count(DISTINCT on_demand_price) AS prices FROM on_demand GROUP BY ALL)
      WINDOW w AS (PARTITION BY instance_type ORDER BY list_date))
WHERE prices = 1 AND prev_prices = 1 AND on_demand_price <> prev_price""",
    "windows_premium": """
SELECT w.region, w.sku, strftime(timezone('UTC', w.fetched_at), '%Y-%m') AS month,
       count(*) AS pairs,
       CAST(sum(w.price) AS DOUBLE) / nullif(CAST(sum(l.price) AS DOUBLE), 0) - 1 AS premium
FROM (SELECT fetch_id, region, sku, fetched_at, it.meterName AS meter,
             left(it.productName, length(it.productName) - 8) AS base, it.retailPrice AS price
      FROM items WHERE it.type = 'Consumption' AND suffix(it.meterName, ' Spot')
        AND suffix(it.productName, ' Windows')) w
JOIN (SELECT fetch_id, it.meterName AS meter, it.productName AS product,
             min(it.retailPrice) AS price
      FROM items WHERE it.type = 'Consumption' AND suffix(it.meterName, ' Spot')
      GROUP BY ALL HAVING count(*) = 1) l
  ON w.fetch_id = l.fetch_id AND w.meter = l.meter AND w.base = l.product
WHERE w.price IS NOT NULL AND l.price IS NOT NULL
GROUP BY ALL""",
    "zone_month_discount": f"""
SELECT az, strftime(time_stamp, '%Y-%m') AS month, count(*) AS observations,
       count(DISTINCT instance_type) AS types, {DISCOUNT} AS mean_discount
FROM svod GROUP BY ALL""",
    "ingest_aws": """
SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider, batch, pull_id
FROM aws_landed""",
    "ingest_azure": """
SELECT az, instance_type, prod_desc, spot_price, time_stamp, provider, fetch_id, batch
FROM azure_valid""",
    "cheapest_zone_per_type": """
SELECT provider, instance_type, prod_desc, day, az, avg_price, zones FROM (
  SELECT *, min(avg_price) OVER g AS best, count(*) OVER g AS zones FROM (
    SELECT provider, instance_type, prod_desc, CAST(time_stamp AS DATE) AS day, az,
           CAST(sum(spot_price) AS DOUBLE) / count(*) AS avg_price
    FROM obs GROUP BY ALL)
  WINDOW g AS (PARTITION BY provider, instance_type, prod_desc, day))
WHERE avg_price = best""",
    "price_per_vcpu_leaderboard": f"""
SELECT provider, CAST(rank AS INT) AS rank, instance_type, vpc, avg_price, per_vcpu FROM (
  SELECT *, row_number() OVER (PARTITION BY provider ORDER BY per_vcpu, instance_type, vpc)
           AS rank
  FROM (SELECT *, avg_price / vpc AS per_vcpu FROM (
        SELECT provider, instance_type, vpc,
               CAST(sum(spot_price) AS DOUBLE) / count(*) AS avg_price
        FROM catalog
        WHERE vpc > 0 AND {LINUX}
          AND time_stamp >= TIMESTAMP '2026-05-25 00:00:00'
          AND time_stamp < TIMESTAMP '2026-06-01 00:00:00'
        GROUP BY ALL)))
WHERE rank <= 10""",
    "spot_price_volatility": f"""
SELECT {SERIES}, strftime(time_stamp, '%Y-%m') AS month, count(*) AS observations,
       stddev_samp(CAST(spot_price AS DOUBLE)) AS stddev_price,
       CASE WHEN sum(spot_price) <> 0 THEN stddev_samp(CAST(spot_price AS DOUBLE))
            / (CAST(sum(spot_price) AS DOUBLE) / count(*)) END AS cv,
       CASE WHEN min(spot_price) <> 0
            THEN CAST(max(spot_price) AS DOUBLE) / CAST(min(spot_price) AS DOUBLE) END
         AS range_ratio
FROM obs GROUP BY ALL HAVING count(*) >= 2""",
    "time_weighted_spot_price": f"""
SELECT {SERIES}, CAST(day AS DATE) AS day, CAST(floor(sum(m) / 1000000) AS BIGINT)
         AS covered_seconds,
       CAST(sum(spot_price * m) AS DOUBLE) / sum(m) AS twap
FROM (
  SELECT *, date_diff('microsecond', greatest(time_stamp, CAST(day AS TIMESTAMP)),
                      least(until, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) AS m
  FROM (
    SELECT *, unnest(generate_series(CAST(time_stamp AS DATE),
                                     CAST(until - INTERVAL 1 MICROSECOND AS DATE),
                                     INTERVAL 1 DAY)) AS day
    FROM (
      SELECT *, coalesce(lead(time_stamp) OVER (PARTITION BY {SERIES} ORDER BY time_stamp),
                         TIMESTAMP '2026-07-01 00:00:00') AS until
      FROM (SELECT {SERIES}, time_stamp, min(spot_price) AS spot_price FROM obs
            WHERE provider = 'AWS' GROUP BY ALL))
    WHERE until > time_stamp))
WHERE m > 0 GROUP BY ALL""",
    "spec_changes": """
SELECT a.provider, a.instance_type, a.snapshot_at AS from_snapshot, b.snapshot_at AS to_snapshot,
       concat_ws(',',
         CASE WHEN a.free_tier IS DISTINCT FROM b.free_tier THEN 'free_tier' END,
         CASE WHEN a.architecture IS DISTINCT FROM b.architecture THEN 'architecture' END,
         CASE WHEN a.cpu_speed IS DISTINCT FROM b.cpu_speed THEN 'cpu_speed' END,
         CASE WHEN a.vpc IS DISTINCT FROM b.vpc THEN 'vpc' END,
         CASE WHEN a.memory IS DISTINCT FROM b.memory THEN 'memory' END) AS changed
FROM (
  SELECT o.*, s.idx FROM (
    SELECT provider, instance_type, snapshot_at, min(free_tier) AS free_tier,
           min(architecture) AS architecture, min(cpu_speed) AS cpu_speed, min(vpc) AS vpc,
           min(memory) AS memory
    FROM (SELECT DISTINCT * FROM spec_snapshots) GROUP BY ALL HAVING count(*) = 1) o
  JOIN (SELECT provider, snapshot_at,
               row_number() OVER (PARTITION BY provider ORDER BY snapshot_at) AS idx
        FROM (SELECT DISTINCT provider, snapshot_at FROM spec_snapshots)) s
    USING (provider, snapshot_at)) a
JOIN (
  SELECT o.*, s.idx FROM (
    SELECT provider, instance_type, snapshot_at, min(free_tier) AS free_tier,
           min(architecture) AS architecture, min(cpu_speed) AS cpu_speed, min(vpc) AS vpc,
           min(memory) AS memory
    FROM (SELECT DISTINCT * FROM spec_snapshots) GROUP BY ALL HAVING count(*) = 1) o
  JOIN (SELECT provider, snapshot_at,
               row_number() OVER (PARTITION BY provider ORDER BY snapshot_at) AS idx
        FROM (SELECT DISTINCT provider, snapshot_at FROM spec_snapshots)) s
    USING (provider, snapshot_at)) b
  ON a.provider = b.provider AND a.instance_type = b.instance_type AND b.idx = a.idx + 1
WHERE changed <> ''""",
    "duplicate_pull_report": """
SELECT pull_id, min(AvailabilityZone) AS az, min(fetched_at) AS fetched_at, sum(copies) AS rows,
       count(*) AS distinct_rows, sum(copies) - count(*) AS in_pull_copies,
       count(*) FILTER (WHERE seen) AS seen_before,
       count(*) - count(*) FILTER (WHERE seen) AS new_rows
FROM (
  SELECT *, (fetched_at, pull_id) <> min((fetched_at, pull_id)) OVER (
           PARTITION BY AvailabilityZone, InstanceType, ProductDescription, SpotPrice, Timestamp)
           AS seen
  FROM (SELECT pull_id, fetched_at, AvailabilityZone, InstanceType, ProductDescription,
               SpotPrice, Timestamp, count(*) AS copies
        FROM aws_spot_history GROUP BY ALL))
GROUP BY pull_id""",
    "late_arrivals_report": """
SELECT pull_id, min(fetched_at) AS fetched_at, count(*) AS rows,
       count(*) FILTER (WHERE instant < timezone('UTC', window_start)) AS before_window,
       count(*) FILTER (WHERE lag_us > 35 * 86400000000) AS over_35_days,
       CAST(floor(max(lag_us) / 86400000000) AS BIGINT) AS max_lag_days
FROM (SELECT *, date_diff('microsecond', instant, timezone('UTC', fetched_at)) AS lag_us
      FROM aws_parsed WHERE instant IS NOT NULL)
GROUP BY pull_id
HAVING count(*) FILTER (WHERE instant < timezone('UTC', window_start)) > 0""",
    "reconcile_warehouse_raw": """
SELECT provider, az, instance_type, prod_desc, time_stamp,
       CASE WHEN st.prices IS NULL THEN 'missing' WHEN ld.prices IS NULL THEN 'extra'
            WHEN st.prices <> ld.prices THEN 'price_differs' END AS status,
       st.mn AS stored_min, ld.mn AS landed_min
FROM (SELECT provider, az, instance_type, prod_desc, time_stamp,
             list_sort(list_distinct(list(spot_price))) AS prices, min(spot_price) AS mn
      FROM legacy WHERE time_stamp < TIMESTAMP '2025-05-01 00:00:00' GROUP BY ALL) st
FULL JOIN (SELECT provider, az, instance_type, prod_desc, time_stamp,
                  list_sort(list_distinct(list(spot_price))) AS prices, min(spot_price) AS mn
           FROM incoming WHERE time_stamp < TIMESTAMP '2025-05-01 00:00:00' GROUP BY ALL) ld
  USING (provider, az, instance_type, prod_desc, time_stamp)
WHERE st.prices IS NULL OR ld.prices IS NULL OR st.prices <> ld.prices""",
    "azure_page_chain_check": """
SELECT fetch_id, min(region) AS region, min(sku) AS sku, min(fetched_at) AS fetched_at,
       count(*) AS pages, sum(len(Items)) AS items, max(page_no) AS max_page_no
FROM pages GROUP BY fetch_id
HAVING NOT (min(page_no) = 0 AND max(page_no) = count(*) - 1
            AND count(DISTINCT page_no) = count(*)
            AND arg_max(NextPageLink IS NULL OR NextPageLink = '', page_no)
            AND count(*) FILTER (WHERE NextPageLink IS NULL OR NextPageLink = '') = 1)""",
    "parse_spot_timestamps": """
SELECT DISTINCT Timestamp AS raw, instant AS utc,
       CASE WHEN instant IS NOT NULL THEN wall END AS wall_clock,
       CASE WHEN instant IS NOT NULL THEN CAST(offset_min AS INT) END AS offset_minutes
FROM aws_parsed WHERE Timestamp IS NOT NULL""",
    "quarantine_report": r"""
SELECT source, reason, count(*) AS rejected FROM (
  SELECT 'aws_spot_history' AS source,
         CASE WHEN az IS NULL OR instance_type IS NULL OR prod_desc IS NULL OR SpotPrice IS NULL
                   OR Timestamp IS NULL THEN 'null_field'
              WHEN strlen(az) > 100 OR strlen(instance_type) > 100 OR strlen(prod_desc) > 100
                THEN 'too_long'
              WHEN spot_price IS NULL THEN 'bad_number'
              WHEN instant IS NULL THEN 'bad_time' END AS reason
  FROM aws_parsed
  UNION ALL
  SELECT 'aws_instance_types',
         CASE WHEN InstanceType IS NULL OR FreeTierEligible IS NULL
                   OR ProcessorInfo.SustainedClockSpeedInGhz IS NULL
                   OR VCpuInfo.DefaultVCpus IS NULL OR MemoryInfo.SizeInMiB IS NULL
                   OR snapshot_at IS NULL THEN 'null_field'
              WHEN strlen(InstanceType) > 100 THEN 'too_long' END
  FROM aws_instance_types
  UNION ALL
  SELECT 'on_demand_list',
         CASE WHEN InstanceType IS NULL OR OnDemandPrice IS NULL THEN 'null_field'
              WHEN strlen(InstanceType) > 100 THEN 'too_long'
              WHEN NOT regexp_full_match(trim(OnDemandPrice, '$€£¥₣₹'), '[0-9]+(\.[0-9]{1,6})?')
                   OR try_cast(trim(OnDemandPrice, '$€£¥₣₹') AS DECIMAL(18,6)) IS NULL
                THEN 'bad_number' END
  FROM on_demand_list
  UNION ALL
  SELECT 'azure_price_pages',
         CASE WHEN it.armSkuName IS NULL OR it.armRegionName IS NULL OR it.productName IS NULL
                   OR it.retailPrice IS NULL THEN 'null_field'
              WHEN strlen(it.armSkuName) > 100 OR strlen(it.armRegionName) > 100
                   OR strlen(it.productName) > 100 THEN 'too_long' END
  FROM items WHERE it.type = 'Consumption' AND contains(it.meterName, 'Spot')
  UNION ALL
  SELECT 'azure_vm_sizes',
         CASE WHEN name IS NULL OR numberOfCores IS NULL OR memoryInMB IS NULL THEN 'null_field'
              WHEN strlen(name) > 100 THEN 'too_long' END
  FROM azure_vm_sizes WHERE location = 'homewest'
  UNION ALL
  SELECT 'raw_spot_prices',
         CASE WHEN NOT regexp_full_match(time_stamp,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   OR try_cast(time_stamp AS TIMESTAMP) IS NULL THEN 'bad_time' END
  FROM raw_spot_prices)
WHERE reason IS NOT NULL GROUP BY source, reason""",
    "new_dimension_rows": """
SELECT * FROM aws_specs a
WHERE snapshot_at > (SELECT min(snapshot_at) FROM aws_specs)
  AND NOT EXISTS (SELECT 1 FROM aws_specs f
                  WHERE f.snapshot_at = (SELECT min(snapshot_at) FROM aws_specs)
                    AND f.instance_type = a.instance_type)""",
    "latest_spec_snapshot": """
SELECT instance_type, free_tier, architecture, cpu_speed, vpc, memory, provider, snapshot_at
FROM spec_snapshots
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY provider, instance_type)""",
    "azure_spot_discount": """
SELECT sp.region, sp.sku, sp.product, strftime(timezone('UTC', sp.fetched_at), '%Y-%m') AS month,
       count(*) AS pairs,
       1 - CAST(sum(sp.price) AS DOUBLE) / nullif(CAST(sum(pg.price) AS DOUBLE), 0)
         AS mean_discount
FROM (SELECT fetch_id, region, sku, fetched_at, it.productName AS product,
             left(it.meterName, length(it.meterName) - 5) AS base, it.retailPrice AS price
      FROM items WHERE it.type = 'Consumption' AND suffix(it.meterName, ' Spot')) sp
JOIN (SELECT fetch_id, it.productName AS product, it.meterName AS meter,
             min(it.retailPrice) AS price
      FROM items WHERE it.type = 'Consumption' GROUP BY ALL HAVING count(*) = 1) pg
  ON sp.fetch_id = pg.fetch_id AND sp.product = pg.product AND sp.base = pg.meter
WHERE sp.price IS NOT NULL AND pg.price IS NOT NULL
GROUP BY ALL""",
    "cross_provider_size_match": f"""
SELECT vcpu, memory_gib, a.avg AS aws_avg, z.avg AS azure_avg, a.types AS aws_types,
       z.types AS azure_types,
       CASE WHEN a.avg < z.avg THEN 'AWS' WHEN a.avg > z.avg THEN 'Azure' ELSE 'tie' END
         AS cheaper
FROM (SELECT vpc AS vcpu, CAST(round(memory / 1024.0) AS BIGINT) AS memory_gib, provider,
             count(DISTINCT instance_type) AS types,
             CAST(sum(spot_price) AS DOUBLE) / count(*) AS avg
      FROM catalog
      WHERE vpc IS NOT NULL AND memory IS NOT NULL AND {LINUX}
        AND strftime(time_stamp, '%Y-%m') = '2026-03'
      GROUP BY ALL) a
JOIN (SELECT vpc AS vcpu, CAST(round(memory / 1024.0) AS BIGINT) AS memory_gib, provider,
             count(DISTINCT instance_type) AS types,
             CAST(sum(spot_price) AS DOUBLE) / count(*) AS avg
      FROM catalog
      WHERE vpc IS NOT NULL AND memory IS NOT NULL AND {LINUX}
        AND strftime(time_stamp, '%Y-%m') = '2026-03'
      GROUP BY ALL) z USING (vcpu, memory_gib)
WHERE a.provider = 'AWS' AND z.provider = 'Azure'""",
    "spot_above_list_periods": """
SELECT az, instance_type, prod_desc, min(time_stamp) AS start_time,
       arg_max_null(nxt, time_stamp) AS end_time, count(*) AS records,
       max(spot_price) AS max_price
FROM (
  SELECT *, sum(CASE WHEN above AND coalesce(NOT prev_above, true) THEN 1 ELSE 0 END) OVER (
           PARTITION BY az, instance_type, prod_desc ORDER BY time_stamp
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM (
    SELECT *, spot_price >= lp AS above, lead(time_stamp) OVER w AS nxt,
           lag(spot_price >= lp) OVER w AS prev_above
    FROM (SELECT az, instance_type, prod_desc, time_stamp, min(spot_price) AS spot_price,
                 min(on_demand_price) AS lp
          FROM svod WHERE instance_type IN (
            SELECT instance_type FROM svod GROUP BY 1
            HAVING min(on_demand_price) = max(on_demand_price))
          GROUP BY ALL)
    WINDOW w AS (PARTITION BY az, instance_type, prod_desc ORDER BY time_stamp)))
WHERE above GROUP BY az, instance_type, prod_desc, run""",
    "approx_heavy_types": """
SELECT provider, instance_type, observations, share FROM (
  SELECT provider, instance_type, n AS observations,
         CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY provider) AS share
  FROM (SELECT provider, instance_type, count(*) AS n FROM obs GROUP BY ALL))
WHERE share >= 0.01""",
    "discount_size_trend": """
SELECT provider, count(*) AS rows, regr_slope(discount, log2(vpc)) AS slope,
       regr_intercept(discount, log2(vpc)) AS intercept, regr_r2(discount, log2(vpc)) AS r2
FROM svod WHERE vpc > 0 AND discount IS NOT NULL
GROUP BY provider HAVING min(vpc) <> max(vpc)""",
    "spec_history_scd2": """
SELECT r.instance_type, r.free_tier, r.architecture, r.cpu_speed, r.vpc, r.memory,
       v.valid_from, v.valid_to, v.valid_to IS NULL AS is_current
FROM (
  SELECT instance_type, run, min(snapshot_at) AS valid_from, arg_max_null(nxt, idx) AS valid_to
  FROM (
    SELECT *, sum(CASE WHEN prev_idx IS NULL OR prev_idx <> idx - 1 OR prev_sig <> sig
                       THEN 1 ELSE 0 END)
                OVER (PARTITION BY instance_type ORDER BY idx
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM (
      SELECT *, lag(idx) OVER w AS prev_idx, lag(sig) OVER w AS prev_sig
      FROM (
        SELECT t.instance_type, t.snapshot_at, t.sig, s.idx, s.nxt
        FROM (SELECT instance_type, snapshot_at,
                     string_agg(coalesce(CAST(free_tier AS VARCHAR), '~') || '|'
                                || coalesce(architecture, '~') || '|'
                                || coalesce(CAST(cpu_speed AS VARCHAR), '~') || '|'
                                || coalesce(CAST(vpc AS VARCHAR), '~') || '|'
                                || coalesce(CAST(memory AS VARCHAR), '~'), ';' ORDER BY
                                free_tier, architecture, cpu_speed, vpc, memory) AS sig
              FROM (SELECT DISTINCT instance_type, free_tier, architecture, cpu_speed, vpc,
                                    memory, snapshot_at FROM aws_specs)
              GROUP BY ALL) t
        JOIN (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS idx,
                     lead(snapshot_at) OVER (ORDER BY snapshot_at) AS nxt
              FROM (SELECT DISTINCT snapshot_at FROM aws_specs)) s USING (snapshot_at))
      WINDOW w AS (PARTITION BY instance_type ORDER BY idx)))
  GROUP BY instance_type, run) v
JOIN (SELECT DISTINCT instance_type, free_tier, architecture, cpu_speed, vpc, memory, snapshot_at
      FROM aws_specs) r
  ON r.instance_type = v.instance_type AND r.snapshot_at = v.valid_from""",
}


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL over views named as the source tables."""
    gated = (f"SELECT * FROM catalog WHERE NOT EXISTS "
             f"(SELECT 1 FROM ({_quality_report_sql()}) WHERE should_error)")
    finals = {**_FINAL, **_MORE, "run_quality_checks": _quality_report_sql(),
              "publish_catalog_version": gated, "refresh_all": _FINAL["build_price_catalog"]}
    return {name: PIPELINE_SQL + final for name, final in finals.items()}
