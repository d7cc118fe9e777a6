"""History-keeping dimensions: cars, drivers and clients (type 2).

Each full build takes a source snapshot; each incremental run reads only source
rows newer than the table's latest ``start_dt``, appends them and re-closes the
versions that were still open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.functions.keys import clean_card, personnel_number
from fleetwh.functions.time import open_end, wall_time
from fleetwh.operators.history import close_versions, flag_closed, reclose
from fleetwh.operators.incremental import high_watermark, rows_after
from fleetwh.operators.store import TableStore
from fleetwh.sources.tables import read_source

DIM_CARS_COLUMNS = ["plate_num", "start_dt", "model_name", "revision_dt", "deleted_flag", "end_dt"]
DIM_DRIVERS_COLUMNS = [
    "driver_license_num", "first_name", "last_name", "middle_name", "driver_license_dt", "card_num",
    "start_dt", "birth_dt", "deleted_flag", "end_dt", "personnel_num",
]
DIM_CLIENTS_COLUMNS = ["start_dt", "phone_num", "card_num", "deleted_flag", "end_dt"]

# Order of versions within a key: start_dt, then these tie-breaks, ascending
# with NULLs first, so tied versions get zero length in a repeatable order.
CAR_TIES = ["model_name", "revision_dt"]
DRIVER_TIES = ["driver_license_num", "card_num", "first_name", "last_name", "middle_name"]
CLIENT_TIES = ["card_num"]


def version_order(ties: list[str]) -> list:
    return [F.col("start_dt"), *[F.col(c).asc_nulls_first() for c in ties]]

INCREMENTAL_CUT = dt.datetime(2024, 1, 15)


# --- cars -------------------------------------------------------------------

def car_versions(car_pool: DataFrame) -> DataFrame:
    """Distinct register rows as versions; the retirement flag comes from the source."""
    return car_pool.distinct().select(
        "plate_num",
        F.col("update_dt").alias("start_dt"),
        F.col("model").alias("model_name"),
        "revision_dt",
        F.col("finished_flg").alias("deleted_flag"),
    )


def _close_cars(versions: DataFrame) -> DataFrame:
    # Only 'N' rows are ordered and closed; a retired ('Y') row stays open, so
    # a retired car keeps two open rows, and superseded rows stay 'N'.
    active = close_versions(versions.where(F.col("deleted_flag") == "N"), "plate_num", version_order(CAR_TIES))
    retired = versions.where(F.col("deleted_flag") != "N").withColumn("end_dt", open_end())
    return active.unionByName(retired).select(*DIM_CARS_COLUMNS)


def dim_cars(car_pool: DataFrame) -> DataFrame:
    """Full car history from the register snapshot."""
    return _close_cars(car_versions(car_pool))


def extend_dim_cars(existing: DataFrame, car_pool: DataFrame) -> DataFrame:
    """Append register rows newer than the history's latest version."""
    mark = high_watermark(existing, "start_dt")
    new = car_versions(rows_after(car_pool, "update_dt", mark))
    open_active = (F.col("deleted_flag") == "N") & (F.col("end_dt") == open_end())
    active = reclose(existing, new.where(F.col("deleted_flag") == "N"), "plate_num", version_order(CAR_TIES), open_active, refresh_flag=False)
    retired = new.where(F.col("deleted_flag") != "N").withColumn("end_dt", open_end())
    return active.unionByName(retired.select(*DIM_CARS_COLUMNS))


# --- drivers ----------------------------------------------------------------

def driver_versions(drivers: DataFrame) -> DataFrame:
    """Distinct register rows keyed by personnel number (the licence without whitespace)."""
    return drivers.distinct().select(
        F.col("driver_license").alias("driver_license_num"),
        "first_name", "last_name", "middle_name",
        F.col("driver_valid_to").alias("driver_license_dt"),
        clean_card("card_num").alias("card_num"),
        F.col("update_dt").alias("start_dt"),
        "birth_dt",
        personnel_number("driver_license").alias("personnel_num"),
    )


def dim_drivers(drivers: DataFrame) -> DataFrame:
    """Full driver history; exactly one open ('N') version per driver."""
    closed = flag_closed(close_versions(driver_versions(drivers), "personnel_num", version_order(DRIVER_TIES)))
    return closed.select(*DIM_DRIVERS_COLUMNS)


def extend_dim_drivers(existing: DataFrame, drivers: DataFrame) -> DataFrame:
    mark = high_watermark(existing, "start_dt")
    new = driver_versions(rows_after(drivers, "update_dt", mark)).withColumn("deleted_flag", F.lit("N"))
    return reclose(existing, new, "personnel_num", version_order(DRIVER_TIES), F.col("deleted_flag") == "N", refresh_flag=True)


# --- clients ----------------------------------------------------------------

def client_versions(rides: DataFrame) -> DataFrame:
    """One version per order: no change detection, repeated orders included."""
    return rides.select(
        F.col("dt").alias("start_dt"),
        F.col("client_phone").alias("phone_num"),
        clean_card("card_num").alias("card_num"),
    )


def dim_clients(rides: DataFrame) -> DataFrame:
    """Phone-to-card history. A corporate phone can own a large share of all
    orders, so its versions are closed per (phone, hour) rather than per phone."""
    closed = flag_closed(close_versions(client_versions(rides), "phone_num", version_order(CLIENT_TIES), bucketed=True))
    return closed.select(*DIM_CLIENTS_COLUMNS)


def extend_dim_clients(existing: DataFrame, rides: DataFrame) -> DataFrame:
    mark = high_watermark(existing, "start_dt")
    new = client_versions(rows_after(rides, "dt", mark)).withColumn("deleted_flag", F.lit("N"))
    return reclose(
        existing, new, "phone_num", version_order(CLIENT_TIES), F.col("deleted_flag") == "N", refresh_flag=True, bucketed=True
    )


# --- jobs over a source folder ----------------------------------------------

def dim_cars_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Car history (type 2) built from the whole car register snapshot."""
    return dim_cars(read_source(spark, source_dir, "car_pool"))


def dim_drivers_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver history keyed by personnel number, built from the driver register."""
    return dim_drivers(read_source(spark, source_dir, "drivers"))


def dim_clients_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client phone-to-card history, one version per order."""
    return dim_clients(read_source(spark, source_dir, "rides"))


# --- dimensions kept in a table store ------------------------------------------
#
# A history is stored as two parts: closed versions, which never change again
# and are only appended to, and open versions (end 2222-12-31 23:59:59), one
# or two per key, which each run replaces. An incremental run therefore reads
# and rewrites only the open part, never the whole history.

def _is_open() -> Column:
    return F.col("end_dt") == open_end()


def store_dimension(store: TableStore, name: str, table: DataFrame) -> DataFrame:
    """Store a full build of a history as its closed and open parts."""
    store.write(replace={f"{name}_closed": table.where(~_is_open()), f"{name}_open": table.where(_is_open())})
    return read_dimension(store, name)


def read_dimension(store: TableStore, name: str) -> DataFrame:
    return store.read(f"{name}_closed").unionByName(store.read(f"{name}_open"))


def extend_stored_dimension(store: TableStore, name: str, source: DataFrame, extend) -> DataFrame:
    """Run ``extend`` (one of the ``extend_dim_*``) over the open part only.

    The latest version of every key is open, so the open part alone gives the
    watermark; versions closed by this run are appended to the closed part.
    """
    changed = extend(store.read(f"{name}_open"), source)
    store.write(append={f"{name}_closed": changed.where(~_is_open())}, replace={f"{name}_open": changed.where(_is_open())})
    return read_dimension(store, name)


def _two_step(spark, source, time_col, build, extend, name, cut):
    store = TableStore(spark)
    store_dimension(store, name, build(source.where(F.col(time_col) < wall_time(cut))))
    return extend_stored_dimension(store, name, source, extend)


def dim_cars_incremental(spark: SparkSession, source_dir: str, cut: dt.datetime = INCREMENTAL_CUT) -> DataFrame:
    """Load the car history from register rows before ``cut``, then extend it with the rest."""
    return _two_step(spark, read_source(spark, source_dir, "car_pool"), "update_dt", dim_cars, extend_dim_cars, "dim_cars", cut)


def dim_drivers_incremental(spark: SparkSession, source_dir: str, cut: dt.datetime = INCREMENTAL_CUT) -> DataFrame:
    """Load the driver history from register rows before ``cut``, then extend it with the rest."""
    return _two_step(
        spark, read_source(spark, source_dir, "drivers"), "update_dt", dim_drivers, extend_dim_drivers, "dim_drivers", cut
    )


def dim_clients_incremental(spark: SparkSession, source_dir: str, cut: dt.datetime = INCREMENTAL_CUT) -> DataFrame:
    """Load the client history from orders before ``cut``, then extend it with the rest."""
    return _two_step(spark, read_source(spark, source_dir, "rides"), "dt", dim_clients, extend_dim_clients, "dim_clients", cut)


def current_driver_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every driver: who they are and where payouts go today."""
    return dim_drivers_load(spark, source_dir).where(F.col("deleted_flag") == "N").select(
        "personnel_num", "last_name", "first_name", "middle_name", "card_num", "driver_license_dt", "start_dt"
    )


def shared_client_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment cards that more than one client phone has used."""
    return (
        dim_clients_load(spark, source_dir)
        .where(F.col("card_num").isNotNull())
        .groupBy("card_num")
        .agg(
            F.countDistinct("phone_num").alias("phones_cnt"),
            F.min("start_dt").alias("first_dt"),
            F.max("start_dt").alias("last_dt"),
        )
        .where(F.col("phones_cnt") >= 2)
    )
