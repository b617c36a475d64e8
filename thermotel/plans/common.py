"""Helpers shared by several query topics."""

from pyspark.sql import DataFrame

from thermotel.geocoding.lookup import Geocoding
from thermotel.geocoding.service import RecordedService
from thermotel.operators.hotels import prepare_hotels
from thermotel.sources.dataset import Dataset


def build_recorded_geocoding(data: Dataset) -> Geocoding:
    """Build a geocoder that replays the dataset's recorded service responses."""
    return Geocoding(RecordedService(data.geocoder_responses), data.countries)


def load_geocoded_hotels(data: Dataset) -> DataFrame:
    return prepare_hotels(data.hotels, build_recorded_geocoding(data))
