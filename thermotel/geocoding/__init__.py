"""Geocode hotel addresses using a live service, recorded responses, a gazetteer or a cache."""
