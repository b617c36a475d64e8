"""Entry points for data quality checks and coverage reports on hotels and weather readings."""

from pyspark.sql import DataFrame, SparkSession

from thermotel.jobs.master import write_master_catalog
from thermotel.operators import clusters, coverage, hotel_quality, weather_quality
from thermotel.operators.cells import cell_to_geohash
from thermotel.operators.weather import daily_means
from thermotel.plans.common import load_geocoded_hotels, build_recorded_geocoding
from thermotel.sources.dataset import Dataset
from thermotel.sources.scratch import create_scratch_folder


def hotel_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hotel row counts per country: located, repaired, failed, dropped and matched to weather."""
    data = Dataset(spark, data_dir)
    return hotel_quality.reconcile_row_counts(
        data.hotels, data.weather, build_recorded_geocoding(data)
    )


def hotel_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hotel ids and the columns in which their rows conflict."""
    return hotel_quality.find_id_conflicts(Dataset(spark, data_dir).hotels)


def hotel_coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotels more than 50 km from the others in their city, flagging coordinates that look swapped."""
    return hotel_quality.find_coordinate_outliers(Dataset(spark, data_dir).hotels)


def hotel_city_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing cities from the nearest hotel within 10 km that has a city."""
    return hotel_quality.impute_cities(Dataset(spark, data_dir).hotels)


def hotel_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of duplicate listings: near-identical names within 200 metres, including transitive matches."""
    return clusters.find_duplicate_groups(Dataset(spark, data_dir).hotels)


def hotel_master_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog into one geocoded master record per hotel, with its source id and row counts."""
    data = Dataset(spark, data_dir)
    scratch = create_scratch_folder(spark, "master")
    paths = map(scratch.path_of, ("catalog", "ids", "quarantine"))
    return write_master_catalog(data.hotels, *paths, build_recorded_geocoding(data))


def hotel_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with a valid temperature per hotel, giving a reason for hotels with no coverage."""
    data = Dataset(spark, data_dir)
    return cell_to_geohash(
        coverage.compute_hotel_coverage(load_geocoded_hotels(data), data.weather)
    )


def cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hotel and weather coverage per cell to identify unmatched cells and join skew."""
    data = Dataset(spark, data_dir)
    return cell_to_geohash(coverage.compute_cell_coverage(data.hotels, data.weather))


def geohash_precision_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of hotels matched to weather and the join output size at geohash precisions 1 to 8."""
    data = Dataset(spark, data_dir)
    return coverage.sweep_geohash_precision(data.hotels, data.weather)


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a cell has no valid readings, and the hotels affected."""
    data = Dataset(spark, data_dir)
    return cell_to_geohash(weather_quality.gaps(daily_means(data.weather), data.hotels))


def weather_stuck_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose sensor reported an identical temperature for at least five days."""
    return weather_quality.find_stuck_sites(Dataset(spark, data_dir).weather)


def weather_site_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a site deviated by more than 8 degrees Celsius from the median of the sites in its cell."""
    return cell_to_geohash(
        weather_quality.find_site_outliers(Dataset(spark, data_dir).weather)
    )


def weather_daily_site_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cell means that weight each site equally, regardless of how often it reports."""
    return cell_to_geohash(
        weather_quality.compute_site_balanced_means(Dataset(spark, data_dir).weather)
    )
