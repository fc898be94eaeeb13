"""Reference SQL in the DuckDB dialect, one statement per query.

The statements share common table expressions for the keyed history, the
staging view, the fact and the wide sales; they are written from the same
definitions as the Spark jobs, not from the jobs' code, and serve as their
independent statement in tests. Tables are views named after the inputs.
"""

from __future__ import annotations

RAW = ["month", "town", "flat_type", "block", "street_name", "storey_range",
       "floor_area_sqm", "flat_model", "lease_commence_date", "remaining_lease",
       "resale_price"]
RAW_LIST = ", ".join(RAW)
FINGERPRINT = "md5(concat_ws('|', " + ", ".join(f"coalesce({c}, '')" for c in RAW) + "))"
AS_OF = "DATE '2026-06-30'"


def keyed(source: str) -> str:
    """Keyed rows of ``source`` (a relation with the eleven text columns)."""
    return f"""
SELECT row_md5sum || '-' || CAST(row_counter AS VARCHAR) AS unique_id, row_md5sum,
       CAST(row_counter AS BIGINT) AS row_counter,
       month, town, flat_type, block, street_name, storey_range,
       TRY_CAST(floor_area_sqm AS DOUBLE) AS floor_area_sqm, flat_model,
       CASE WHEN regexp_full_match(trim(lease_commence_date), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(lease_commence_date) AS BIGINT) END AS lease_commence_date,
       remaining_lease, TRY_CAST(resale_price AS DECIMAL(38,9)) AS resale_price
FROM (SELECT *, row_number() OVER (PARTITION BY row_md5sum ORDER BY {RAW_LIST}) AS row_counter
      FROM (SELECT {RAW_LIST}, {FINGERPRINT} AS row_md5sum FROM {source}))"""


def _num(col: str, pattern: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({col}, '{pattern}', 1), '') AS BIGINT)"


MONTH_DATE = """CASE WHEN regexp_full_match(month, '[0-9]{4}-(0?[1-9]|1[0-2])')
     THEN make_date(CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), 1) END"""


def staging(history: str) -> str:
    return f"""
SELECT unique_id, row_md5sum, row_counter, month, {MONTH_DATE} AS date, town, flat_type, block,
       street_name, storey_range,
       {_num('storey_range', '^([0-9]+)')} AS storey_range_min,
       {_num('storey_range', 'TO ([0-9]+)')} AS storey_range_max,
       floor_area_sqm, flat_model, lease_commence_date, remaining_lease,
       {_num('remaining_lease', '([0-9]+) years')} AS remaining_lease_years,
       coalesce({_num('remaining_lease', '([0-9]+) months?')}, 0) AS remaining_lease_months,
       resale_price
FROM ({history})"""


DIM_PROPERTY = f"""
SELECT CAST(storey_id AS BIGINT) AS storey_id, storey_range,
       {_num('storey_range', '^([0-9]+)')} AS storey_range_min,
       {_num('storey_range', 'TO ([0-9]+)')} AS storey_range_max, storey_category
FROM storey_bands"""

DIM_REGIONS = """
SELECT DISTINCT CAST(town_id AS BIGINT) AS town_id, town, region, is_mature_estate FROM town_lookup"""

SPARK_ROUND2 = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)"


def fact(staging_sql: str, as_of: str = AS_OF) -> str:
    lease = "(remaining_lease_years + coalesce(remaining_lease_months, 0) / 12.0)"
    ratio = "CASE WHEN s.floor_area_sqm <> 0 THEN CAST(s.resale_price AS DOUBLE) / s.floor_area_sqm END"
    return f"""
SELECT s.unique_id AS transaction_id, s.date, r.town_id, p.storey_id, s.block, s.street_name,
       s.flat_type, s.floor_area_sqm, s.flat_model, s.lease_commence_date, s.remaining_lease,
       CASE WHEN round({lease}, 2) >= 75 THEN '75+ years'
            WHEN round({lease}, 2) >= 60 THEN '60-75 years'
            WHEN round({lease}, 2) >= 30 THEN '30-60 years' ELSE '0-30 years' END
         AS lease_value_category,
       s.resale_price,
       {SPARK_ROUND2.format(x=ratio)} AS price_per_sqm,
       CASE WHEN s.resale_price < 400000 THEN 'Budget Range (< $400k)'
            WHEN s.resale_price < 600000 THEN 'Medium Range ($400k-$600k)'
            WHEN s.resale_price < 800000 THEN 'High Range ($600k-$800k)'
            ELSE 'Premium Range ($800k+)' END AS price_tier
FROM ({staging_sql}) s
LEFT JOIN ({DIM_REGIONS}) r ON s.town = r.town
LEFT JOIN ({DIM_PROPERTY}) p ON s.storey_range_min = p.storey_range_min
WHERE s.date BETWEEN DATE '2017-01-01' AND {as_of}"""


HISTORY = keyed(f"(SELECT {RAW_LIST} FROM resale_raw)")
STAGING = staging(HISTORY)
FACT = fact(STAGING)
WIDE = f"""
SELECT f.transaction_id, f.date, CAST(year(f.date) AS INTEGER) AS year, r.town, r.region,
       r.is_mature_estate, p.storey_category, f.flat_type, f.floor_area_sqm,
       f.lease_value_category, f.resale_price, f.price_per_sqm, f.price_tier
FROM ({FACT}) f
LEFT JOIN ({DIM_REGIONS}) r ON f.town_id = r.town_id
LEFT JOIN (SELECT storey_id, storey_category FROM ({DIM_PROPERTY})) p ON f.storey_id = p.storey_id"""

MEAN_PRICE = "CAST(sum(resale_price) AS DOUBLE) / count(resale_price)"


def with_wide(body: str) -> str:
    return f"WITH wide AS ({WIDE})\n{body}"


def snapshot(day: str) -> str:
    return (f"(SELECT {RAW_LIST} FROM resale_raw WHERE landed_on <= DATE '{day}' "
            f"AND (withdrawn_on IS NULL OR withdrawn_on > DATE '{day}'))")


CURRENT = f"(SELECT {RAW_LIST} FROM resale_raw WHERE withdrawn_on IS NULL)"

QUERIES: dict[str, str] = {}

QUERIES["key_snapshot"] = HISTORY
QUERIES["stage_resale"] = STAGING
QUERIES["dim_property"] = DIM_PROPERTY
QUERIES["dim_regions"] = DIM_REGIONS
QUERIES["fact_resale"] = FACT
QUERIES["build_mart"] = FACT
QUERIES["wide_sales"] = WIDE

for _name, _keys in {
    "avg_price_by_flat_type": "flat_type",
    "avg_price_by_remaining_lease": "flat_type, lease_value_category",
    "avg_price_by_region": "region",
    "avg_price_by_location_and_type": "region, town, flat_type",
}.items():
    QUERIES[_name] = with_wide(
        f"SELECT {_keys}, {MEAN_PRICE} AS avg_resale_price FROM wide GROUP BY {_keys}")

QUERIES["avg_price_drilldown"] = with_wide(f"""
SELECT 'region' AS level, region, CAST(NULL AS VARCHAR) AS town, {MEAN_PRICE} AS avg_resale_price
FROM wide GROUP BY region
UNION ALL
SELECT 'town' AS level, region, town, {MEAN_PRICE} AS avg_resale_price FROM wide GROUP BY region, town""")

QUERIES["answer_report_requests"] = with_wide(f"""
, req AS (
  SELECT request_id, report, region AS req_region,
         CASE WHEN years IS NULL OR len(years) = 0 THEN NULL ELSE years END AS ys,
         CASE WHEN flat_types IS NULL OR len(flat_types) = 0 THEN NULL ELSE flat_types END AS ts
  FROM report_requests
), hit AS (
  SELECT q.request_id, q.report, q.req_region, w.*
  FROM req q JOIN wide w
    ON (q.ys IS NULL OR list_contains(q.ys, w.year))
   AND (q.ts IS NULL OR list_contains(q.ts, w.flat_type))
)
SELECT request_id,
       CASE WHEN report IN ('by_region', 'by_location_and_type', 'drilldown') THEN region END AS region,
       CASE WHEN report = 'by_location_and_type' OR (report = 'drilldown' AND req_region IS NOT NULL)
            THEN town END AS town,
       CASE WHEN report IN ('by_flat_type', 'by_remaining_lease', 'by_location_and_type')
            THEN flat_type END AS flat_type,
       CASE WHEN report = 'by_remaining_lease' THEN lease_value_category END AS lease_value_category,
       {MEAN_PRICE} AS avg_resale_price
FROM hit
WHERE report IN ('by_flat_type', 'by_remaining_lease', 'by_region', 'by_location_and_type', 'drilldown')
  AND (report <> 'drilldown' OR req_region IS NULL OR region = req_region)
GROUP BY ALL""")

QUERIES["price_tier_mix"] = with_wide("""
SELECT year, region, price_tier, count(*) AS sales,
       count(*) / sum(count(*)) OVER (PARTITION BY year, region) AS share
FROM wide GROUP BY year, region, price_tier""")

QUERIES["flat_type_share_by_town"] = with_wide("""
SELECT year, town, flat_type, count(*) AS sales,
       count(*) / sum(count(*)) OVER (PARTITION BY year, town) AS share
FROM wide WHERE town IS NOT NULL GROUP BY year, town, flat_type""")

QUERIES["lease_band_mix"] = with_wide(f"""
SELECT year, flat_type, lease_value_category, count(*) AS sales, {MEAN_PRICE} AS avg_resale_price,
       avg(price_per_sqm) AS avg_price_per_sqm
FROM wide GROUP BY year, flat_type, lease_value_category""")

QUERIES["storey_category_premium"] = with_wide("""
, g AS (SELECT year, flat_type, storey_category, count(*) AS sales, avg(price_per_sqm) AS avg_price_per_sqm
        FROM wide WHERE storey_category IS NOT NULL AND price_per_sqm IS NOT NULL
        GROUP BY year, flat_type, storey_category)
SELECT g.*, 100.0 * (g.avg_price_per_sqm / b.avg_price_per_sqm - 1) AS premium_pct
FROM g LEFT JOIN g b ON b.storey_category = 'Low' AND b.year = g.year
  AND b.flat_type IS NOT DISTINCT FROM g.flat_type""")

QUERIES["mature_estate_premium"] = with_wide("""
SELECT year, flat_type, mature_avg, non_mature_avg, 100.0 * (mature_avg / non_mature_avg - 1) AS premium_pct
FROM (SELECT year, flat_type,
             avg(CASE WHEN is_mature_estate THEN price_per_sqm END) AS mature_avg,
             avg(CASE WHEN NOT is_mature_estate THEN price_per_sqm END) AS non_mature_avg
      FROM wide WHERE is_mature_estate IS NOT NULL AND price_per_sqm IS NOT NULL
      GROUP BY year, flat_type)
WHERE mature_avg IS NOT NULL AND non_mature_avg IS NOT NULL""")

QUERIES["monthly_price_trend"] = with_wide(f"""
SELECT date AS month_start, town, flat_type, count(*) AS sales, {MEAN_PRICE} AS avg_resale_price,
       avg(price_per_sqm) AS avg_price_per_sqm
FROM wide GROUP BY date, town, flat_type""")

QUERIES["median_price_by_town_year"] = with_wide("""
SELECT year, town, flat_type, count(*) AS sales, CAST(median(CAST(resale_price AS DOUBLE)) AS DOUBLE) AS median_price
FROM wide WHERE resale_price IS NOT NULL GROUP BY year, town, flat_type""")

QUERIES["price_per_sqm_by_town_year"] = with_wide("""
SELECT year, town, count(*) AS sales, avg(price_per_sqm) AS avg_price_per_sqm,
       min(price_per_sqm) AS min_price_per_sqm, max(price_per_sqm) AS max_price_per_sqm
FROM wide WHERE price_per_sqm IS NOT NULL GROUP BY year, town""")

QUERIES["yoy_price_change"] = with_wide(f"""
, g AS (SELECT town, flat_type, year, {MEAN_PRICE} AS avg_resale_price FROM wide
        WHERE town IS NOT NULL AND flat_type IS NOT NULL AND resale_price IS NOT NULL
        GROUP BY town, flat_type, year)
SELECT g.town, g.flat_type, g.year, g.avg_resale_price, p.avg_resale_price AS prev_avg_resale_price,
       100.0 * (g.avg_resale_price / p.avg_resale_price - 1) AS change_pct
FROM g LEFT JOIN g p ON p.town = g.town AND p.flat_type = g.flat_type AND p.year = g.year - 1""")

QUERIES["rolling_12m_avg_price"] = with_wide("""
, m AS (SELECT town, date AS month_start, count(*) AS month_sales, sum(resale_price) AS s
        FROM wide WHERE town IS NOT NULL AND resale_price IS NOT NULL GROUP BY town, date)
SELECT a.town, a.month_start, a.month_sales, sum(b.month_sales) AS rolling_sales,
       CAST(sum(b.s) AS DOUBLE) / sum(b.month_sales) AS rolling_avg_price
FROM m a JOIN m b ON a.town = b.town AND b.month_start > a.month_start - INTERVAL 12 MONTH
  AND b.month_start <= a.month_start
GROUP BY a.town, a.month_start, a.month_sales""")

QUERIES["top_sales_per_town_year"] = with_wide("""
SELECT town, year, transaction_id, resale_price, price_rank FROM (
  SELECT town, year, transaction_id, resale_price,
         CAST(rank() OVER (PARTITION BY town, year ORDER BY resale_price DESC) AS INTEGER) AS price_rank
  FROM wide WHERE town IS NOT NULL AND resale_price IS NOT NULL)
WHERE price_rank <= 5""")

QUERIES["town_rank_by_price_per_sqm"] = with_wide("""
SELECT year, town, avg_price_per_sqm,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY avg_price_per_sqm DESC) AS INTEGER) AS town_rank
FROM (SELECT year, town, avg(price_per_sqm) AS avg_price_per_sqm FROM wide
      WHERE town IS NOT NULL AND price_per_sqm IS NOT NULL GROUP BY year, town)""")

QUERIES["cumulative_sales_by_region"] = with_wide("""
SELECT region, month_start, month_sales,
       sum(month_sales) OVER (PARTITION BY region ORDER BY month_start) AS cumulative_sales
FROM (SELECT region, date AS month_start, count(*) AS month_sales FROM wide GROUP BY region, date)""")

QUERIES["monthly_sales_grid"] = with_wide(f"""
, grid AS (SELECT t.town, CAST(m.month_start AS DATE) AS month_start
           FROM (SELECT DISTINCT town FROM ({DIM_REGIONS})) t,
                generate_series(DATE '2017-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) m(month_start))
SELECT g.town, g.month_start, count(w.transaction_id) AS sales,
       CAST(sum(w.resale_price) AS DOUBLE) / count(w.resale_price) AS avg_resale_price
FROM grid g LEFT JOIN wide w ON w.town = g.town AND w.date = g.month_start
GROUP BY g.town, g.month_start""")

QUERIES["price_percentile_within_town"] = with_wide("""
SELECT transaction_id, town, year, resale_price,
       CASE WHEN count(*) OVER (PARTITION BY town, year) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY town, year ORDER BY resale_price) - 1)
                 / (count(*) OVER (PARTITION BY town, year) - 1) END AS pct_rank
FROM wide WHERE town IS NOT NULL AND resale_price IS NOT NULL""")

QUERIES["price_histogram"] = with_wide("""
SELECT year, CAST(floor(resale_price / 50000) * 50000 AS BIGINT) AS bucket_start, count(*) AS sales
FROM wide WHERE resale_price IS NOT NULL GROUP BY ALL""")

QUERIES["block_sales_summary"] = f"""
WITH fact AS ({FACT})
SELECT r.town, f.block, f.street_name, count(*) AS sales,
       CAST(sum(f.resale_price) AS DOUBLE) / count(f.resale_price) AS avg_resale_price,
       min(f.date) AS first_sale, max(f.date) AS last_sale
FROM fact f JOIN ({DIM_REGIONS}) r ON f.town_id = r.town_id
GROUP BY r.town, f.block, f.street_name"""

QUERIES["lease_decay_curve"] = f"""
WITH fact AS ({FACT}), stg AS ({STAGING})
SELECT f.flat_type, s.remaining_lease_years, count(*) AS sales, avg(f.price_per_sqm) AS avg_price_per_sqm
FROM fact f JOIN stg s ON f.transaction_id = s.unique_id
WHERE s.remaining_lease_years IS NOT NULL AND f.price_per_sqm IS NOT NULL
GROUP BY f.flat_type, s.remaining_lease_years"""

QUERIES["regional_price_spread"] = with_wide(f"""
SELECT year, region, count(*) AS towns, min(a) AS min_town_avg, max(a) AS max_town_avg,
       100.0 * (max(a) / min(a) - 1) AS spread_pct
FROM (SELECT year, region, town, {MEAN_PRICE} AS a FROM wide
      WHERE region IS NOT NULL AND resale_price IS NOT NULL GROUP BY year, region, town)
GROUP BY year, region""")

QUERIES["area_band_price"] = with_wide(f"""
SELECT flat_type, CAST(floor(floor_area_sqm / 10) * 10 AS BIGINT) AS area_band, count(*) AS sales,
       {MEAN_PRICE} AS avg_resale_price
FROM wide WHERE floor_area_sqm IS NOT NULL GROUP BY ALL""")

QUERIES["price_outliers"] = with_wide("""
, base AS (SELECT transaction_id, town, flat_type, year, price_per_sqm FROM wide
           WHERE town IS NOT NULL AND flat_type IS NOT NULL AND price_per_sqm IS NOT NULL)
, m AS (SELECT town, flat_type, year, median(price_per_sqm) AS m FROM base
        GROUP BY ALL HAVING count(*) >= 10)
, d AS (SELECT b.*, m.m, abs(b.price_per_sqm - m.m) AS dev FROM base b JOIN m USING (town, flat_type, year))
, mad AS (SELECT town, flat_type, year, median(dev) AS mad FROM d GROUP BY ALL HAVING median(dev) > 0)
SELECT d.transaction_id, d.town, d.flat_type, d.year, d.price_per_sqm, d.m AS group_median,
       (d.price_per_sqm - d.m) / mad.mad AS robust_z
FROM d JOIN mad USING (town, flat_type, year)
WHERE abs((d.price_per_sqm - d.m) / mad.mad) > 3""")

QUERIES["repeat_sale_pairs"] = f"""
WITH stg AS ({STAGING}),
per AS (SELECT town, block, street_name, storey_range, flat_type, flat_model, floor_area_sqm,
               lease_commence_date, date, CAST(sum(resale_price) AS DOUBLE) / count(resale_price) AS price
        FROM stg
        WHERE date BETWEEN DATE '2017-01-01' AND {AS_OF} AND resale_price IS NOT NULL
          AND town IS NOT NULL AND block IS NOT NULL AND street_name IS NOT NULL
          AND storey_range IS NOT NULL AND flat_type IS NOT NULL AND flat_model IS NOT NULL
          AND floor_area_sqm IS NOT NULL AND lease_commence_date IS NOT NULL
        GROUP BY ALL),
nxt AS (SELECT *, lead(date) OVER w AS to_date, lead(price) OVER w AS to_price FROM per
        WINDOW w AS (PARTITION BY town, block, street_name, storey_range, flat_type, flat_model,
                     floor_area_sqm, lease_commence_date ORDER BY date))
SELECT town, block, street_name, storey_range, flat_type, flat_model, floor_area_sqm,
       lease_commence_date, date AS from_date, to_date, price AS from_price, to_price,
       100.0 * (to_price / nullif(price, 0) - 1) AS change_pct
FROM nxt WHERE to_date IS NOT NULL"""

_TOWN_SET = "(SELECT DISTINCT town FROM town_lookup)"
QUERIES["raw_value_quality"] = f"""
WITH r AS (SELECT *, town IN {_TOWN_SET} AS town_known,
                  TRY_CAST(floor_area_sqm AS DOUBLE) AS area_d,
                  TRY_CAST(resale_price AS DECIMAL(38,9)) AS price_d FROM resale_raw)
SELECT column_name, rows, null_count, unparseable_count FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({cond})) AS unparseable_count FROM r"
    for c, cond in [
        ("month", f"({MONTH_DATE}) IS NULL"),
        ("town", "NOT town_known"),
        ("flat_type", "flat_type NOT IN ('1 ROOM','2 ROOM','3 ROOM','4 ROOM','5 ROOM','EXECUTIVE','MULTI-GENERATION')"),
        ("block", "FALSE"),
        ("street_name", "FALSE"),
        ("storey_range", f"{_num('storey_range', '^([0-9]+)')} IS NULL OR {_num('storey_range', 'TO ([0-9]+)')} IS NULL"),
        ("floor_area_sqm", "area_d IS NULL OR area_d = 0"),
        ("flat_model", "FALSE"),
        ("lease_commence_date", "NOT regexp_full_match(trim(lease_commence_date), '[+-]?[0-9]+')"),
        ("remaining_lease", f"{_num('remaining_lease', '([0-9]+) years')} IS NULL"),
        ("resale_price", "price_d IS NULL OR price_d = 0"),
    ]) + ")"

QUERIES["quarantine_unparseable_rows"] = f"""
SELECT unique_id, reasons, month, floor_area_sqm, resale_price FROM (
  SELECT *, list_filter([CASE WHEN date IS NULL THEN 'month' END,
                         CASE WHEN floor_area_sqm IS NULL OR floor_area_sqm = 0 THEN 'floor_area_sqm' END,
                         CASE WHEN resale_price IS NULL THEN 'resale_price' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({STAGING}))
WHERE len(reasons) > 0"""

QUERIES["unmatched_lookup_values"] = f"""
WITH s AS (SELECT * FROM ({STAGING}) WHERE date BETWEEN DATE '2017-01-01' AND {AS_OF})
SELECT 'town' AS kind, town AS value, count(*) AS sales FROM s
WHERE NOT EXISTS (SELECT 1 FROM ({DIM_REGIONS}) r WHERE r.town = s.town) GROUP BY town
UNION ALL
SELECT 'storey_range' AS kind, storey_range AS value, count(*) AS sales FROM s
WHERE NOT EXISTS (SELECT 1 FROM ({DIM_PROPERTY}) p WHERE p.storey_range_min = s.storey_range_min)
GROUP BY storey_range"""

QUERIES["seed_duplicate_keys"] = f"""
SELECT 'town_lookup' AS seed, 'town' AS key_column, town AS key_value, count(*) AS rows,
       count(DISTINCT (town_id, town, region, is_mature_estate)) AS versions
FROM town_lookup GROUP BY town HAVING count(*) > 1
UNION ALL
SELECT 'town_lookup', 'town_id', CAST(town_id AS VARCHAR), count(*),
       count(DISTINCT (town_id, town, region, is_mature_estate))
FROM town_lookup GROUP BY town_id HAVING count(*) > 1
UNION ALL
SELECT 'storey_bands', 'storey_range_min', CAST(m AS VARCHAR), count(*),
       count(DISTINCT (storey_id, storey_range, storey_category))
FROM (SELECT *, {_num('storey_range', '^([0-9]+)')} AS m FROM storey_bands) GROUP BY m HAVING count(*) > 1"""

QUERIES["duplicate_sale_groups"] = f"""
SELECT {FINGERPRINT} AS row_md5sum, count(*) AS copies, month, town, block, street_name, resale_price
FROM {CURRENT} GROUP BY {RAW_LIST} HAVING count(*) >= 2"""

QUERIES["fingerprint_collisions"] = f"""
SELECT row_md5sum, count(*) AS variants, sum(n) AS rows FROM (
  SELECT {FINGERPRINT} AS row_md5sum, count(*) AS n FROM resale_raw GROUP BY {RAW_LIST})
GROUP BY row_md5sum HAVING count(*) > 1"""

QUERIES["town_text_variants"] = f"""
SELECT raw_town, normalized_town, raw_town IN {_TOWN_SET} AS exact_match,
       normalized_town IN {_TOWN_SET} AS normalized_match, sales
FROM (SELECT town AS raw_town, upper(regexp_replace(town, '^\\s+|\\s+$', '', 'g')) AS normalized_town,
             count(*) AS sales
      FROM resale_raw WHERE town IS NOT NULL GROUP BY town)"""

QUERIES["flat_model_variants"] = """
SELECT model_key, list_sort(list(DISTINCT flat_model)) AS spellings, count(*) AS sales
FROM (SELECT flat_model, lower(regexp_replace(regexp_replace(flat_model, '^\\s+|\\s+$', '', 'g'),
                                              '\\s+', ' ', 'g')) AS model_key
      FROM resale_raw WHERE flat_model IS NOT NULL)
GROUP BY model_key"""

QUERIES["snapshot_as_of"] = """
SELECT * FROM resale_raw WHERE landed_on <= DATE '2026-12-31'
  AND (withdrawn_on IS NULL OR withdrawn_on > DATE '2026-12-31')"""

QUERIES["snapshot_activity_by_day"] = """
WITH days AS (SELECT landed_on AS day FROM resale_raw UNION
              SELECT withdrawn_on FROM resale_raw WHERE withdrawn_on IS NOT NULL)
SELECT d.day,
       (SELECT count(*) FROM resale_raw WHERE landed_on = d.day) AS landed,
       (SELECT count(*) FROM resale_raw WHERE withdrawn_on = d.day) AS withdrawn,
       (SELECT count(*) FROM resale_raw WHERE landed_on <= d.day
          AND (withdrawn_on IS NULL OR withdrawn_on > d.day)) AS snapshot_rows
FROM days d"""

QUERIES["late_reported_sales"] = f"""
SELECT m AS month_start, count(*) AS sales, count(*) FILTER (WHERE delay > 60) AS late_sales,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT {MONTH_DATE} AS m, landed_on - last_day({MONTH_DATE}) AS delay FROM resale_raw)
WHERE m >= DATE '2025-01-01' GROUP BY m"""

_OLD_TEXT = f"""
SELECT row_md5sum || '-' || CAST(row_number() OVER (PARTITION BY row_md5sum ORDER BY {RAW_LIST}) AS VARCHAR)
         AS unique_id, month, town, block, street_name, resale_price
FROM (SELECT *, {FINGERPRINT} AS row_md5sum FROM {snapshot('2025-12-31')})"""

QUERIES["withdrawn_sales"] = f"""
SELECT * FROM ({_OLD_TEXT}) o
WHERE o.unique_id NOT IN (SELECT unique_id FROM ({keyed(CURRENT)}))"""

QUERIES["insert_new_keys"] = f"""
SELECT * FROM ({keyed(CURRENT)}) n
WHERE n.unique_id NOT IN (SELECT unique_id FROM ({keyed(snapshot('2025-12-31'))}))"""

_PEAKS = f"""
WITH fp AS (SELECT {RAW_LIST}, {FINGERPRINT} AS row_md5sum, landed_on, withdrawn_on FROM resale_raw
            WHERE landed_on <= DATE '2026-12-31'),
ev AS (SELECT row_md5sum, greatest(landed_on, DATE '2025-01-02') AS day, 1 AS d FROM fp
       UNION ALL
       SELECT row_md5sum, withdrawn_on, -1 FROM fp
       WHERE withdrawn_on IS NOT NULL AND withdrawn_on <= DATE '2026-12-31'),
per AS (SELECT row_md5sum, day, sum(d) AS d FROM ev GROUP BY ALL),
run AS (SELECT row_md5sum, day, sum(d) OVER (PARTITION BY row_md5sum ORDER BY day) AS present FROM per),
high AS (SELECT row_md5sum, day, max(present) OVER (PARTITION BY row_md5sum ORDER BY day) AS high FROM run),
steps AS (SELECT row_md5sum, day, coalesce(lag(high) OVER (PARTITION BY row_md5sum ORDER BY day), 0) + 1 AS lo,
                 high AS hi FROM high)
"""

QUERIES["replay_daily_snapshots"] = _PEAKS + f"""
, keys AS (SELECT row_md5sum, unnest(generate_series(CAST(lo AS BIGINT), CAST(hi AS BIGINT))) AS row_counter FROM steps WHERE hi >= lo)
, rowtext AS (SELECT DISTINCT ON (row_md5sum) * FROM ({keyed('(SELECT * FROM resale_raw)')}))
SELECT k.row_md5sum || '-' || CAST(k.row_counter AS VARCHAR) AS unique_id, k.row_md5sum,
       CAST(k.row_counter AS BIGINT) AS row_counter, t.month, t.town, t.flat_type, t.block,
       t.street_name, t.storey_range, t.floor_area_sqm, t.flat_model, t.lease_commence_date,
       t.remaining_lease, t.resale_price
FROM keys k JOIN rowtext t ON t.row_md5sum = k.row_md5sum"""

QUERIES["export_fact_by_month"] = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_number,
       count(*) AS row_count, CAST(sum(resale_price) AS DECIMAL(38,9)) AS total_resale_price
FROM ({FACT}) GROUP BY ALL"""

QUERIES["fact_incremental_refresh"] = f"""
WITH hist AS ({QUERIES['replay_daily_snapshots']})
{fact(staging('SELECT * FROM hist'))}"""
