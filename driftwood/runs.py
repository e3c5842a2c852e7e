"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the input tables
(``<name>.parquet``) and returns the job's result as a lazy DataFrame.  They
are thin: the work lives in :mod:`driftwood.plans` and friends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood.plans import (
    car_features, episodes, feature_store, ingest, links, listings, loading, models, price_ranges as ranges,
    quality, readings, revisions, stations)
from driftwood.operators import encoding
from driftwood.sources import files, releases, sinks, table_log, typed_csv
from driftwood.sources.fetch import save_bodies
from driftwood.session import materialize, work_dir
from driftwood.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _warehouse(spark: SparkSession, root: str, base: str) -> str:
    """A logged table below ``base`` that starts with the stored readings."""
    table_log.adopt(spark, f"{base}/warehouse", f"{root.rstrip('/')}/station_readings.parquet")
    return f"{base}/warehouse"


# --- readings ---------------------------------------------------------------

def daily_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid hourly readings per day and PM2.5 band."""
    return readings.daily_band_counts(_t(spark, root, "station_readings"))


def pm25_band(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 band of every warehouse reading."""
    return readings.pm25_band(_t(spark, root, "station_readings"))


def reading_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and day of every warehouse reading."""
    return readings.reading_date_parts(_t(spark, root, "station_readings"))


def read_csv_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings lines parsed into one value per cell."""
    return readings.read_csv_lenient(_t(spark, root, "reading_lines"))


def union_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings files stacked by header name."""
    return readings.union_by_header(_t(spark, root, "reading_lines"))


def parse_reading_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with a valid strict date."""
    return readings.parse_reading_dates(_t(spark, root, "reading_lines"))


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw readings files not yet staged: stage each one as a CSV,
    quarantine its rejects, and return the clean rows."""
    base = work_dir(spark, "clean_readings")
    listing = _t(spark, root, "file_listing")
    staged = listing.where(listing.folder == files.STAGED).select("file_name")
    return readings.clean_readings_job(_t(spark, root, "reading_lines"), f"{base}/staged",
                                       f"{base}/rejects", staged)


def write_staged_csv(spark: SparkSession, root: str) -> DataFrame:
    """Stage the clean rows of the pending readings files, one CSV per file,
    and count each staged file's rows as read back from storage."""
    base = work_dir(spark, "staged_readings")
    clean = readings.clean_readings_full(
        _t(spark, root, "reading_lines"),
        files.pending_files(readings.csv_lines_only(_t(spark, root, "reading_lines"))
                            .select("file_name").distinct(), _t(spark, root, "file_listing")))
    sinks.write_staged_csv(clean, f"{base}/staged")
    back = sinks.read_staged_csv(spark, f"{base}/staged")
    return (back.groupBy("staged_name").count()
            .selectExpr("substring(staged_name, length('transformed_') + 1) AS source_file",
                        "staged_name", "CAST(count AS BIGINT) AS n_rows"))


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings files and lines that cannot be cleaned, with a reason, as
    written to the rejects table; the other lines are loaded."""
    base = work_dir(spark, "split_rejects")
    return loading.load_good_readings(_t(spark, root, "reading_lines"), f"{base}/warehouse", f"{base}/rejects")


def readings_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rewritten partitioned by year and month; rows per partition."""
    base = work_dir(spark, "readings_by_month")
    return readings.write_partitioned_readings(_t(spark, root, "station_readings"),
                                               f"{base}/station_readings")


def load_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rows that a load run appends to the warehouse, after publishing the staged
    files and before refreshing the station features."""
    base = work_dir(spark, "load_readings")
    return loading.load_readings(
        _t(spark, root, "reading_lines"), _warehouse(spark, root, base), base,
        snapshot=_t(spark, root, "station_features"), runs=_t(spark, root, "feature_runs"))


# --- feature store ----------------------------------------------------------

def latest_reading_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Newest reading of each station."""
    return feature_store.latest_reading_per_station(_t(spark, root, "station_readings"))


def register_feature_view(spark: SparkSession, root: str) -> DataFrame:
    """The pm25_features view over the warehouse readings, recorded for the entity station."""
    return feature_store.register_feature_view(spark, _t(spark, root, "station_readings"),
                                               registry=f"{work_dir(spark, 'feature_views')}/views")


def materialize_station_features(spark: SparkSession, root: str) -> DataFrame:
    """Station snapshot brought forward from the last successful refresh to now,
    stored as a new version with a record of the run."""
    return feature_store.materialize_job(
        _t(spark, root, "station_readings"), work_dir(spark, "station_features"), loading.now(),
        snapshot=_t(spark, root, "station_features"), history=_t(spark, root, "feature_runs"))


# --- files ------------------------------------------------------------------

def list_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV files in the landing folder."""
    return files.list_csv_files(_t(spark, root, "file_listing"))


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV files without a staged counterpart."""
    return files.pending_raw_files(_t(spark, root, "file_listing"))


def staged_names(spark: SparkSession, root: str) -> DataFrame:
    """Staged and published names of each raw CSV file."""
    return files.staged_names(_t(spark, root, "file_listing"))


def has_work(spark: SparkSession, root: str) -> DataFrame:
    """Whether a load run has staged CSV files to process."""
    return files.has_work(_t(spark, root, "file_listing"))


def ready_files_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged files whose raw file still exists."""
    return files.ready_files(_t(spark, root, "file_listing"))


def publish_files(spark: SparkSession, root: str) -> DataFrame:
    """Objects under data/ that a publish run writes or replaces."""
    return loading.publish_files(_t(spark, root, "file_listing"), _t(spark, root, "staged_files"),
                                 f"{work_dir(spark, 'publish_files')}/store")


def publish_release(spark: SparkSession, root: str) -> DataFrame:
    """Contents of a release of all staged CSV files."""
    return releases.publish_release(_t(spark, root, "staged_files"), f"{work_dir(spark, 'publish_release')}/store")


# --- listings ---------------------------------------------------------------

def normalise_listing_headers(spark: SparkSession, root: str) -> DataFrame:
    """Normalised header names of each raw car file."""
    return listings.normalise_listing_headers(_t(spark, root, "car_listing_lines"))


def prepare_listings(spark: SparkSession, root: str) -> DataFrame:
    """Normalise all raw car files, stage them, replace the listings table and
    quarantine rejects; returns the listings table as written."""
    base = work_dir(spark, "prepare_listings")
    return listings.prepare_listings_job(_t(spark, root, "car_listing_lines"),
                                         f"{base}/staged", f"{base}/car_listings",
                                         f"{base}/rejects")


def read_csv_strict(spark: SparkSession, root: str) -> DataFrame:
    """Records of the staged CSV files, read strictly with each file's own types;
    a file with a malformed record is one row with the reason."""
    folder = f"{work_dir(spark, 'strict_read')}/staged"
    staged = _t(spark, root, "staged_files")
    names = materialize(save_bodies(staged.where(files.csv_name(staged.file_name)), folder), "staged-names")
    return typed_csv.typed_records(typed_csv.read_files(spark, folder, names))


def reload_revised_files(spark: SparkSession, root: str) -> DataFrame:
    """Readings that change as the warehouse takes over revised files."""
    base = work_dir(spark, "revisions")
    return revisions.reload_revised(_t(spark, root, "staged_files"), _warehouse(spark, root, base),
                                    _t(spark, root, "station_features"), base)


def listing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw car lines that cannot be conformed, with a reason, as written to the
    rejects table; the other lines are loaded."""
    return loading.load_good_listings(_t(spark, root, "car_listing_lines"), work_dir(spark, "listing_rejects"))


# --- car features -----------------------------------------------------------

def car_age(spark: SparkSession, root: str) -> DataFrame:
    """Age of each car against the fixed as-of year."""
    return car_features.car_age_table(_t(spark, root, "car_listings"))


def mileage_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Average mileage per year of age, rounded to two decimals."""
    return car_features.mileage_per_year_table(_t(spark, root, "car_listings"))


def price_per_mile(spark: SparkSession, root: str) -> DataFrame:
    """Price per mile of each listing."""
    return car_features.price_per_mile_table(_t(spark, root, "car_listings"))


def remaining_useful_life(spark: SparkSession, root: str) -> DataFrame:
    """Remaining useful life of each car under a 20-year life."""
    return car_features.remaining_useful_life_table(_t(spark, root, "car_listings"))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labels of the four category columns."""
    return encoding.category_vocabulary(_t(spark, root, "car_listings"))


def label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Sorted-label codes of the four category columns."""
    return encoding.label_codes(_t(spark, root, "car_listings"))


def frequency_codes(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered codes of the four category columns."""
    return encoding.frequency_codes(_t(spark, root, "car_listings"))


def encode_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings with category labels replaced by their codes."""
    return car_features.encode_listings(_t(spark, root, "car_listings"))


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Brand and model names recovered from their codes."""
    return car_features.decode_labels(_t(spark, root, "car_listings"))


def feature_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of each model feature."""
    return car_features.feature_moments(_t(spark, root, "car_listings"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's ten features as one array, with its price."""
    return car_features.assemble_features(_t(spark, root, "car_listings"))


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's standardised feature array."""
    return car_features.scale_features(_t(spark, root, "car_listings"))


def brand_year_prices(spark: SparkSession, root: str) -> DataFrame:
    """Plausible-price statistics per brand and model year."""
    return car_features.brand_year_prices(_t(spark, root, "car_listings"))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Training or test side of each listing."""
    return car_features.holdout_split(_t(spark, root, "car_listings"))


# --- catalogue links --------------------------------------------------------

def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor href of every fetched page, in document order."""
    return links.extract_links(_t(spark, root, "catalogue_pages"))


def csv_links(spark: SparkSession, root: str) -> DataFrame:
    """Page links that end in 'csv'."""
    return links.csv_links(_t(spark, root, "catalogue_pages"))


def link_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Local file name of each CSV link."""
    return links.link_file_names(_t(spark, root, "catalogue_pages"))


def exclude_names(spark: SparkSession, root: str) -> DataFrame:
    """CSV links minus the excluded file names."""
    return links.exclude_names(_t(spark, root, "catalogue_pages"))


def new_links(spark: SparkSession, root: str) -> DataFrame:
    """CSV file names linked from the catalogue and not landed yet."""
    return links.new_links(_t(spark, root, "catalogue_pages"), _t(spark, root, "file_listing"))


def harvest_new_links(spark: SparkSession, root: str) -> DataFrame:
    """New CSV files with their links; the linked files are saved in a landing folder."""
    return loading.harvest(*[_t(spark, root, name) for name in ("catalogue_pages", "file_listing", "linked_files")],
                           f"{work_dir(spark, 'harvest')}/landing")


def page_og_url(spark: SparkSession, root: str) -> DataFrame:
    """Declared canonical address of each page."""
    return links.page_og_url(_t(spark, root, "catalogue_pages"))


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Every page link resolved to an absolute address and split into parts."""
    return links.resolve_links(_t(spark, root, "catalogue_pages"))


def catalogue_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rows that one run of the whole air-quality ingest appends."""
    names = ("catalogue_pages", "file_listing", "linked_files", "station_readings", "station_features", "feature_runs")
    return ingest.ingest_catalogue(*[_t(spark, root, name) for name in names], work_dir(spark, "ingest"))


# --- models -------------------------------------------------------------------

def price_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and store the price forest, then score every listing."""
    base = work_dir(spark, "price_model")
    return models.price_model_job(_t(spark, root, "car_listings"), f"{base}/model",
                                  f"{base}/predictions")


def life_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and store the remaining-life forest, then score every listing."""
    base = work_dir(spark, "life_model")
    return models.life_model_job(_t(spark, root, "car_listings"), f"{base}/model",
                                 f"{base}/predictions")


def price_holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out error of the price forest against the mean and median predictors."""
    return models.holdout_evaluation(_t(spark, root, "car_listings"), models.PRICE)


def life_holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out error of the remaining-life forest."""
    return models.holdout_evaluation(_t(spark, root, "car_listings"), models.LIFE)


def draft_price_unit(spark: SparkSession, root: str) -> DataFrame:
    """The all-in-one price unit fitted, stored, reloaded and applied."""
    base = work_dir(spark, "draft_price_unit")
    return models.draft_unit_job(_t(spark, root, "car_listings"), models.PRICE,
                                 f"{base}/unit", f"{base}/predictions")


def draft_life_unit(spark: SparkSession, root: str) -> DataFrame:
    """The all-in-one remaining-life unit fitted, stored, reloaded and applied."""
    base = work_dir(spark, "draft_life_unit")
    return models.draft_unit_job(_t(spark, root, "car_listings"), models.LIFE,
                                 f"{base}/unit", f"{base}/predictions")


def score_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """The newest day's listings scored by a stored model trained on earlier ones."""
    base = work_dir(spark, "scored_later")
    return models.score_with_saved_model(_t(spark, root, "car_listings"), f"{base}/model",
                                         f"{base}/predictions", f"{base}/rejects")


def asking_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Asking prices against estimates by models that never saw the car."""
    return models.asking_price_check(_t(spark, root, "car_listings"))


def price_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The range in which nine of ten cars like each listed one are priced."""
    return ranges.price_ranges(_t(spark, root, "car_listings"))


# --- station histories --------------------------------------------------------

def station_directory(spark: SparkSession, root: str) -> DataFrame:
    """One clean record per station."""
    return stations.station_directory(_t(spark, root, "station_readings"))


def bad_air_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each station's episodes of very high PM2.5."""
    return episodes.bad_air_episodes(_t(spark, root, "station_readings"))


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the station features known a day before it."""
    return feature_store.point_in_time_features(_t(spark, root, "station_readings"))


# --- reading quality ----------------------------------------------------------

def station_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean and maximum PM2.5 per station over de-duplicated readings."""
    return quality.station_daily_means(_t(spark, root, "station_readings"))


def duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Readings stored more than once, with the copy that is kept."""
    return quality.duplicate_loads(_t(spark, root, "station_readings"))


def file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw readings file: lines, clean rows and rejects by reason."""
    return quality.file_quality_report(_t(spark, root, "reading_lines"))
