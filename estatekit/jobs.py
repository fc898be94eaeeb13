"""Entry points: each job reads the resale tables of one data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``: ``resale_raw`` (every sale row seen in a landed
snapshot, with landing and withdrawal dates), ``landed_csv_lines`` (raw text
of landed CSV files), ``town_lookup`` and ``storey_bands`` (the two seeds)
and ``report_requests`` (logged dashboard requests). Jobs that store tables
write them under a fresh run folder inside the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.operators.keys import key_snapshot, key_snapshot_by_date, unkeyed_snapshot
from estatekit.plans import analytics, mart, reports, turning_points
from estatekit.sources.seeds import load_storey_seed, load_town_seed

# Reporting date the mart is built for over the bundled history.
MART_AS_OF = "2026-06-30"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_sales(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    """Every sale row seen in a landed snapshot, as text, with landing and withdrawal dates.

    With ``years``, only rows whose month text starts with one of them are
    read. The filter reaches the Parquet scan, and since every copy of a
    fingerprint shares its month text, keys of the kept rows do not change.
    """
    df = table(spark, data_dir, "resale_raw")
    return df.where(month_in_years(years)) if years else df


def month_in_years(years) -> "F.Column":
    """True when the month text starts with ``YYYY-`` for one of ``years``."""
    cond = F.lit(False)
    for y in sorted({int(v) for v in years}):
        cond = cond | F.col("month").startswith(f"{y:04d}-")
    return cond


def history(spark: SparkSession, data_dir: str, years=None, keyed: bool = True) -> DataFrame:
    """All raw sale rows taken as one snapshot. Without ``keyed`` the keys are
    NULL, here and in what is built from it, and no rows are shuffled for them."""
    raw = raw_sales(spark, data_dir, years)
    return key_snapshot(raw) if keyed else unkeyed_snapshot(raw)


def seeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The town and storey seeds with declared types."""
    d = data_dir.rstrip("/")
    return (load_town_seed(spark, f"{d}/town_lookup.parquet"),
            load_storey_seed(spark, f"{d}/storey_bands.parquet"))


def staging(spark: SparkSession, data_dir: str, years=None, keyed: bool = True) -> DataFrame:
    """The staging view: history with parsed date, storey bounds and lease parts."""
    return mart.stage_resale(history(spark, data_dir, years, keyed))


def dims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The town and storey dimensions built from the seeds."""
    towns, storeys = seeds(spark, data_dir)
    return mart.dim_regions(towns), mart.dim_property(storeys)


def fact(spark: SparkSession, data_dir: str, as_of: str = MART_AS_OF,
         lookups: tuple[DataFrame, DataFrame] | None = None, years=None, keyed: bool = True) -> DataFrame:
    """The sales fact as of ``as_of``; pass ``lookups`` to reuse loaded
    dimensions and ``years`` to read only those years' sales."""
    regions, storeys = lookups or dims(spark, data_dir)
    return mart.fact_resale(staging(spark, data_dir, years, keyed), regions, storeys, as_of)


def wide(spark: SparkSession, data_dir: str, as_of: str = MART_AS_OF, years=None, keyed: bool = True) -> DataFrame:
    """The fact with year, town, region, mature-estate flag and storey category."""
    regions, storeys = dims(spark, data_dir)
    return mart.wide_sales(fact(spark, data_dir, as_of, (regions, storeys), years, keyed), regions, storeys)


# -- keying and the mart ------------------------------------------------------

def key_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key every raw row as one snapshot and store it, replacing the last one."""
    from estatekit.session import run_dir
    from estatekit.sources.tables import replace_table
    keyed = history(spark, data_dir)
    return replace_table(keyed, f"{run_dir(spark, 'keyed')}/resale_keyed")


def stage_resale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging exposed as a view over the keyed history (not stored)."""
    from estatekit.sources.tables import expose_view
    return expose_view(staging(spark, data_dir), "stg_resale")


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar: one row per day up to the reporting date."""
    return mart.dim_date(spark, MART_AS_OF)


def dim_property_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the storey dimension, replacing the previous one."""
    from estatekit.session import run_dir
    from estatekit.sources.tables import replace_table
    _, storeys = seeds(spark, data_dir)
    return replace_table(mart.dim_property(storeys), f"{run_dir(spark, 'dims')}/dim_property")


def dim_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the town dimension, replacing the previous one."""
    from estatekit.session import run_dir
    from estatekit.sources.tables import replace_table
    towns, _ = seeds(spark, data_dir)
    return replace_table(mart.dim_regions(towns), f"{run_dir(spark, 'dims')}/dim_regions")


def fact_resale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact over the keyed history, as of the mart date."""
    return fact(spark, data_dir)


def wide_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalised sales used by every report."""
    return wide(spark, data_dir)


def build_mart_job(spark: SparkSession, data_dir: str, namespace: str | None = None, history_name: str = "resale_raw.parquet",
                   as_of: str = MART_AS_OF) -> DataFrame:
    """Fully refresh staging, dimensions and fact; return the stored fact.

    History is table ``history_name`` of ``namespace``, a catalog database or
    a folder; by default the raw sales of ``data_dir``, keyed on the way."""
    from estatekit.pipeline import refresh_mart
    from estatekit.session import run_dir
    d = data_dir.rstrip("/")
    return refresh_mart(spark, namespace or d, f"{d}/town_lookup.parquet", f"{d}/storey_bands.parquet",
                        run_dir(spark, "mart"), as_of, history_name)["fact_resale"]


# -- average-price reports ----------------------------------------------------

def avg_price_by_flat_type_job(spark: SparkSession, data_dir: str, years=None, flat_types=None) -> DataFrame:
    """Average resale price per flat type."""
    return reports.avg_price_by_flat_type(wide(spark, data_dir, years=years, keyed=False), years, flat_types)


def avg_price_by_remaining_lease_job(spark: SparkSession, data_dir: str, years=None, flat_types=None) -> DataFrame:
    """Average resale price per lease band within each flat type."""
    return reports.avg_price_by_remaining_lease(wide(spark, data_dir, years=years, keyed=False), years, flat_types)


def avg_price_by_region_job(spark: SparkSession, data_dir: str, years=None, flat_types=None) -> DataFrame:
    """Average resale price per region."""
    return reports.avg_price_by_region(wide(spark, data_dir, years=years, keyed=False), years, flat_types)


def avg_price_drilldown_job(spark: SparkSession, data_dir: str, years=None, flat_types=None) -> DataFrame:
    """Average resale price per region and, below it, per town."""
    return reports.avg_price_drilldown(wide(spark, data_dir, years=years, keyed=False), years, flat_types)


def avg_price_by_location_and_type_job(spark: SparkSession, data_dir: str, years=None, flat_types=None) -> DataFrame:
    """Average resale price per region, town and flat type."""
    return reports.avg_price_by_location_and_type(wide(spark, data_dir, years=years, keyed=False), years, flat_types)


def answer_report_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged dashboard request in one batch."""
    return reports.answer_report_requests(wide(spark, data_dir, keyed=False),
                                          table(spark, data_dir, "report_requests"))


# -- analyses over the wide sales ----------------------------------------------

def _wide_job(fn, keyed: bool = False):
    """Wrap an analysis of the wide sales as a job of (spark, data_dir).

    With ``keyed`` it takes the sales twice, with and without keys."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(*[wide(spark, data_dir, keyed=k) for k in ([True, False] if keyed else [False])])
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


price_tier_mix_job = _wide_job(analytics.price_tier_mix)
flat_type_share_by_town_job = _wide_job(analytics.flat_type_share_by_town)
lease_band_mix_job = _wide_job(analytics.lease_band_mix)
storey_category_premium_job = _wide_job(analytics.storey_category_premium)
mature_estate_premium_job = _wide_job(analytics.mature_estate_premium)
monthly_price_trend_job = _wide_job(analytics.monthly_price_trend)
median_price_by_town_year_job = _wide_job(analytics.median_price_by_town_year)
price_per_sqm_by_town_year_job = _wide_job(analytics.price_per_sqm_by_town_year)
yoy_price_change_job = _wide_job(analytics.yoy_price_change)
rolling_12m_avg_price_job = _wide_job(analytics.rolling_12m_avg_price)
top_sales_per_town_year_job = _wide_job(analytics.top_sales_per_town_year, keyed=True)
town_rank_by_price_per_sqm_job = _wide_job(analytics.town_rank_by_price_per_sqm)
cumulative_sales_by_region_job = _wide_job(analytics.cumulative_sales_by_region)
price_percentile_within_town_job = _wide_job(analytics.price_percentile_within_town, keyed=True)
price_histogram_job = _wide_job(analytics.price_histogram)
regional_price_spread_job = _wide_job(analytics.regional_price_spread)
area_band_price_job = _wide_job(analytics.area_band_price)
price_outliers_job = _wide_job(analytics.price_outliers, keyed=True)
price_turning_points_job = _wide_job(turning_points.price_turning_points)
approx_price_quantiles_job = _wide_job(analytics.approx_price_quantiles)


def monthly_sales_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and mean price for every lookup town and calendar month."""
    regions, storeys = dims(spark, data_dir)
    sales = mart.wide_sales(fact(spark, data_dir, MART_AS_OF, (regions, storeys), keyed=False), regions, storeys)
    return analytics.monthly_sales_grid(sales, regions, MART_AS_OF)


def block_sales_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, mean price and first and last sale per town, block and street."""
    regions, storeys = dims(spark, data_dir)
    return analytics.block_sales_summary(fact(spark, data_dir, MART_AS_OF, (regions, storeys), keyed=False), regions)


def lease_decay_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per sqm by whole years of remaining lease, per flat type."""
    return analytics.lease_decay_curve(fact(spark, data_dir, keyed=False))


def approx_distinct_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses sold per town text."""
    return analytics.approx_distinct_addresses(staging(spark, data_dir, keyed=False))


def stratified_sample_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% sample of fact sales per town."""
    return analytics.stratified_sample(fact(spark, data_dir), fraction=0.01, seed=42, unkeyed=fact(spark, data_dir, keyed=False))


# -- models -------------------------------------------------------------------

def repeat_sale_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive sales of the same flat with the price change."""
    from estatekit.plans import models
    return models.repeat_sale_pairs(mart.in_calendar(staging(spark, data_dir, keyed=False), MART_AS_OF))


def repeat_sales_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly repeat-sales price index, 2017-01 = 100."""
    from estatekit.plans import models
    return models.repeat_sales_index(spark, repeat_sale_pairs_job(spark, data_dir))


def price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted prices of 2026 sales from a model fitted on earlier sales."""
    from estatekit.plans import models
    regions, storeys = dims(spark, data_dir)
    frame = lambda **which: models.model_frame(fact(spark, data_dir, MART_AS_OF, (regions, storeys), **which), regions, storeys)
    # The calendar ends in the year to predict, so only its sales need keys.
    return models.price_model(frame(years=[int(MART_AS_OF[:4])]), f"{MART_AS_OF[:4]}-01-01", train=frame(keyed=False))


def town_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towns grouped by price level, trend and flat mix."""
    from estatekit.plans import models
    return models.town_clusters(wide(spark, data_dir, keyed=False))


def comparable_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale beside the value that recent sales of similar flats give it."""
    from estatekit.plans import valuation
    return valuation.comparable_sales(*[mart.in_calendar(staging(spark, data_dir, keyed=keyed), MART_AS_OF)
                                        for keyed in (True, False)])


def price_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What area, storey and lease each add to the price, per town."""
    from estatekit.plans import valuation
    return valuation.price_drivers(mart.in_calendar(staging(spark, data_dir, keyed=False), MART_AS_OF),
                                   dims(spark, data_dir)[0])


# -- data quality -------------------------------------------------------------

def raw_value_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable values per raw column."""
    from estatekit.plans import quality
    towns, _ = seeds(spark, data_dir)
    return quality.raw_value_quality(raw_sales(spark, data_dir), towns)


def quarantine_unparseable_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows, written to a side table; the fact is built from the rest."""
    from estatekit.plans import quality
    from estatekit.session import run_dir
    from estatekit.sources.tables import replace_table
    out = run_dir(spark, "quarantine")
    good, _ = quality.split_quarantine(staging(spark, data_dir))
    # Only few rows are quarantined, so not all are keyed a second time for them.
    _, bad = quality.split_quarantine(mart.stage_resale(key_snapshot(quality.quarantine_candidates(raw_sales(spark, data_dir)))))
    stored = replace_table(bad, f"{out}/quarantine")
    regions, storeys = dims(spark, data_dir)
    replace_table(mart.fact_resale(good, regions, storeys, MART_AS_OF), f"{out}/fact_resale")
    return stored


def unmatched_lookup_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Town and storey texts of in-calendar sales that match no lookup row."""
    from estatekit.plans import quality
    regions, storeys = dims(spark, data_dir)
    return quality.unmatched_lookup_values(
        mart.in_calendar(staging(spark, data_dir, keyed=False), MART_AS_OF), regions, storeys)


def seed_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys listed more than once in the seeds."""
    from estatekit.plans import quality
    towns, storeys = seeds(spark, data_dir)
    return quality.seed_duplicate_keys(towns, storeys)


def duplicate_sale_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical sale rows published together in the current snapshot."""
    from estatekit.operators.snapshots import current_snapshot
    from estatekit.plans import quality
    return quality.duplicate_sale_groups(current_snapshot(raw_sales(spark, data_dir)))


def fingerprint_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints shared by rows that differ in text."""
    from estatekit.plans import quality
    return quality.fingerprint_collisions(raw_sales(spark, data_dir))


def town_text_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw town texts and how they match lookup towns."""
    from estatekit.plans import quality
    towns, _ = seeds(spark, data_dir)
    return quality.town_text_variants(raw_sales(spark, data_dir), towns)


def flat_model_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-model spellings grouped by case- and space-insensitive form."""
    from estatekit.plans import quality
    return quality.flat_model_variants(raw_sales(spark, data_dir))


# -- snapshots ------------------------------------------------------------------

def snapshot_as_of_job(spark: SparkSession, data_dir: str, day: str = "2026-12-31") -> DataFrame:
    """The published snapshot of ``day``."""
    from estatekit.operators.snapshots import snapshot_as_of
    return snapshot_as_of(raw_sales(spark, data_dir), day)


def snapshot_activity_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed, withdrawn and published per change day."""
    from estatekit.operators.snapshots import snapshot_activity_by_day
    return snapshot_activity_by_day(raw_sales(spark, data_dir))


def late_reported_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month since 2025: sales, late sales and the largest delay."""
    from estatekit.operators.snapshots import late_reported_sales
    return late_reported_sales(raw_sales(spark, data_dir))


def withdrawn_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed sales of the 2025-12-31 snapshot the current snapshot lacks."""
    from estatekit.operators.snapshots import withdrawn_sales
    return withdrawn_sales(raw_sales(spark, data_dir))


def monthly_price_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How later snapshots changed each sale month's count and mean price."""
    from estatekit.operators.revisions import monthly_price_revisions
    return monthly_price_revisions(raw_sales(spark, data_dir))


def history_by_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sales there were by value, beside the rows that history keeps for them."""
    from estatekit.operators.values import history_by_value
    return history_by_value(raw_sales(spark, data_dir))


def sale_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawn sales beside the rows that replaced them the same day."""
    from estatekit.operators.revisions import sale_corrections
    return sale_corrections(raw_sales(spark, data_dir))


def insert_new_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New keys of the current snapshot, appended to a history holding the
    2025-12-31 snapshot; returns the appended rows."""
    from estatekit.operators import load
    from estatekit.operators.snapshots import current_snapshot, keyed_snapshot_as_of
    from estatekit.session import run_dir
    raw = raw_sales(spark, data_dir)
    work = load.load_paths(run_dir(spark, "insert-new-keys"))
    load.merge_insert_only(spark, work["history"], keyed_snapshot_as_of(raw, "2025-12-31"), "2025-12-31")
    load.merge_insert_only(spark, work["history"],
                           key_snapshot(current_snapshot(raw)), "current")
    return (spark.read.schema(load.HISTORY_SCHEMA).parquet(work["history"])
            .where(F.col("source") == "current").drop("source"))


def replay_daily_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every daily snapshot into a stored history; returns it."""
    from estatekit.operators.replay import replay_into_history
    from estatekit.session import run_dir
    return replay_into_history(raw_sales(spark, data_dir), run_dir(spark, "replay"))


def fact_incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a stored fact current from newly inserted history rows only."""
    from estatekit.operators.replay import incremental_fact_refresh
    from estatekit.session import run_dir
    regions, storeys = dims(spark, data_dir)
    return incremental_fact_refresh(raw_sales(spark, data_dir), regions, storeys,
                                    run_dir(spark, "fact-incremental"), as_of=MART_AS_OF)


def report_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums and counts behind every report, kept current from the rows that each day inserts."""
    import datetime as dt

    from estatekit.operators.snapshots import replayed_history
    from estatekit.plans.cells import CELL, update_cells
    from estatekit.session import run_dir
    from estatekit.sources.tables import staged
    regions, storeys = dims(spark, data_dir)
    inserted = mart.stage_resale(replayed_history(raw_sales(spark, data_dir)), "loaded_on")
    sales = mart.wide_sales(mart.fact_resale(inserted, regions, storeys, MART_AS_OF, keep=["loaded_on"]),
                            regions, storeys, "loaded_on")
    cells = f"{run_dir(spark, 'cells')}/report_cells"
    # Stored, so that history is replayed once and not for each update.
    sales = staged(sales.select(*CELL, "resale_price", "loaded_on"))
    # The first load, then what later days inserted.
    update_cells(sales, cells, dt.date(2025, 1, 2))
    return update_cells(sales, cells, dt.date(2026, 12, 31))


def clustered_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact for year and flat-type filters; report what each filter has to read."""
    from estatekit.plans import clustering
    from estatekit.session import run_dir
    keyed = clustering.key_for_files(raw_sales(spark, data_dir), MART_AS_OF)
    sales = mart.fact_resale(mart.stage_resale(keyed, "part"), *dims(spark, data_dir), MART_AS_OF, keep=["part"])
    stored = clustering.store_clustered(sales, None, f"{run_dir(spark, 'clustered')}/fact_resale")
    return clustering.rows_to_read(stored)


def export_fact_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact partitioned by year and month; report each partition."""
    from estatekit.session import run_dir
    regions, storeys = dims(spark, data_dir)
    sales = mart.fact_resale(mart.stage_resale(key_snapshot_by_date(raw_sales(spark, data_dir))), regions, storeys, MART_AS_OF)
    return mart.export_fact_by_month(sales, f"{run_dir(spark, 'export')}/fact_by_month", in_order=True)


# -- landed files -------------------------------------------------------------

def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the landed CSV files."""
    return table(spark, data_dir, "landed_csv_lines")


def read_landed_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of every accepted landed file."""
    from estatekit.sources import landed
    return landed.read_landed_csv(lines(spark, data_dir))


def validate_landed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and line checks of every landed file."""
    from estatekit.sources import landed
    return landed.validate_landed_files(lines(spark, data_dir))


def land_snapshot_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each accepted file as a Parquet snapshot; report row counts."""
    from estatekit.session import run_dir
    from estatekit.sources import landed
    return landed.land_snapshot_files(lines(spark, data_dir), f"{run_dir(spark, 'landing')}/landed")


def external_snapshot_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every accepted file, then read the newest one of each feed as a table over those files."""
    from estatekit.session import run_dir
    from estatekit.sources import landed
    folder = f"{run_dir(spark, 'landing')}/landed"
    landed.land_snapshot_files(lines(spark, data_dir), folder)
    return landed.register_newest_snapshots(spark, "newest_snapshots", folder)


def publication_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each keyed sale of a feed was published, withdrawn and published again."""
    from estatekit.operators.periods import publication_periods
    from estatekit.session import run_dir
    return publication_periods(spark, lines(spark, data_dir), f"{run_dir(spark, 'periods')}/publication_periods")


def ingest_snapshot_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files as a stream, one file per batch; return the history."""
    from estatekit.operators import load
    from estatekit.session import run_dir
    from estatekit.streaming import jobs as streams
    out = run_dir(spark, "stream-ingest")
    files = lines(spark, data_dir)
    streams.announce_files(spark, load.landed_files_in_order(files), f"{out}/manifest")
    streams.ingest_snapshot_stream(spark, f"{out}/manifest", files, out, f"{out}/checkpoint")
    return load.read_history(spark, load.load_paths(out)["history"])


def ingest_landed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file insert-only into a fresh history; return it."""
    from estatekit.operators import load
    from estatekit.session import run_dir
    return load.ingest_landed_files(spark, lines(spark, data_dir), run_dir(spark, "ingest"))


# Landing dates of the bundled files that are taken back.
UNDONE_DATES = (dt.date(2026, 11, 16), dt.date(2026, 12, 21))


def undo_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file, undo those of two dates and return the history that is left."""
    from estatekit.operators import load, undo
    from estatekit.session import run_dir
    work = run_dir(spark, "undo")
    load.ingest_landed_files(spark, lines(spark, data_dir), work)
    undo.undo_load(spark, work, UNDONE_DATES)
    return load.read_history(spark, load.load_paths(work)["history"])


def mirror_latest_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a table equal to each feed's latest snapshot; return it."""
    from estatekit.operators import load
    from estatekit.session import run_dir
    return load.mirror_latest_snapshot(spark, lines(spark, data_dir), run_dir(spark, "mirror"))


def snapshot_file_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added or removed between successive files of a feed."""
    from estatekit.operators.filediff import snapshot_file_diff
    return snapshot_file_diff(lines(spark, data_dir))


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job (ingest, then mart rebuild) from an empty history."""
    from estatekit.pipeline import daily_refresh
    from estatekit.session import run_dir
    towns, storeys = seeds(spark, data_dir)
    out = daily_refresh(spark, lines(spark, data_dir), run_dir(spark, "daily"), towns, storeys,
                        as_of="2026-12-21")
    return out["fact_resale"]


def load_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file into a fresh history and report, per file,
    whether it was accepted and how many rows it landed and inserted."""
    from estatekit.operators import load
    from estatekit.session import run_dir
    work = run_dir(spark, "load-report")
    load.ingest_landed_files(spark, lines(spark, data_dir), work)
    return load.load_report(spark, work).select(
        F.col("source").alias("file_name"), "accepted", "rows_landed", "rows_inserted")


def price_index_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly repeat-sales index per region (2017-01 = 100 in each region)."""
    from estatekit.plans import models
    regions, _ = dims(spark, data_dir)
    pairs = models.repeat_sale_pairs(mart.in_calendar(staging(spark, data_dir, keyed=False), MART_AS_OF))
    return models.repeat_sales_index_by(spark, pairs, regions)
