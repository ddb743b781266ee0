"""Geographic column expressions, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees.

    a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2),
    d = 2 R atan2(sqrt(a), sqrt(1 - a)).
    ``1 - a`` is clamped at zero so that rounding near the antipodes cannot
    produce NaN. A null input gives null.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.greatest(F.lit(1.0) - a, F.lit(0.0))))


def hundredths(km) -> Column:
    """Distance rounded to whole hundredths of a km, half to even on km*100.

    Sums of these integers are exact and independent of summation order;
    divide once by 100 at the end. A non-finite distance (a NaN coordinate
    in stored data) gives null, which sums skip, instead of failing the job.
    """
    return F.rint(_col(km) * 100).try_cast("long")


def round_km(km) -> Column:
    """Distance rounded to 0.01 km, half to even (a leg under 5 m is 0)."""
    return F.rint(_col(km) * 100) / 100


def geo_point(lon, lat) -> Column:
    """The geo point ``[longitude, latitude]`` as the feed publishes it."""
    return F.array(_col(lon), _col(lat))


def geo_point_or_null(lon, lat) -> Column:
    """``[longitude, latitude]`` when both parts are present, else null."""
    lon, lat = _col(lon), _col(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.array(lon, lat))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
