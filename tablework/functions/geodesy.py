"""Ellipsoidal distance on WGS-84 by Vincenty's inverse formula (1975), vectorised.

The formula iterates on the longitude difference on the auxiliary sphere
until it changes by less than 1e-12 radians.  Pairs that have not converged
after ``MAX_ITERATIONS`` (nearly antipodal points) get NaN, which callers
treat as "no distance".  The function works on whole Arrow batches through
a pandas UDF, so Python runs once per batch, not once per row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# WGS-84 semi-major axis (metres) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
MAX_ITERATIONS = 200
TOLERANCE = 1e-12


def vincenty_metres(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Geodesic distance in metres for arrays of degree coordinates; NaN where it does not converge."""
    a, f = WGS84_A, WGS84_F
    b = (1 - f) * a
    phi1, phi2 = np.radians(np.asarray(lat1, float)), np.radians(np.asarray(lat2, float))
    big_l = np.radians(np.asarray(lon2, float) - np.asarray(lon1, float))
    u1, u2 = np.arctan((1 - f) * np.tan(phi1)), np.arctan((1 - f) * np.tan(phi2))
    sin_u1, cos_u1, sin_u2, cos_u2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)

    lam = big_l.copy()
    done = np.zeros(lam.shape, bool)
    sin_sigma = cos_sigma = sigma = cos2_alpha = cos_2sm = np.zeros(lam.shape)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(MAX_ITERATIONS):
            sin_lam, cos_lam = np.sin(lam), np.cos(lam)
            sin_sigma = np.sqrt((cos_u2 * sin_lam) ** 2 + (cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam) ** 2)
            cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
            sigma = np.arctan2(sin_sigma, cos_sigma)
            sin_alpha = np.where(sin_sigma == 0, 0.0, cos_u1 * cos_u2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha ** 2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * sin_u1 * sin_u2 / cos2_alpha)
            c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
            new_lam = big_l + (1 - c) * f * sin_alpha * (
                sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm ** 2)))
            step = np.abs(new_lam - lam)
            lam = np.where(done, lam, new_lam)
            done = done | (step < TOLERANCE) | (sin_sigma == 0)
            if done.all():
                break
        u_sq = cos2_alpha * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
            cos_sigma * (-1 + 2 * cos_2sm ** 2)
            - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
        dist = b * big_a * (sigma - delta_sigma)
    dist = np.where(sin_sigma == 0, 0.0, dist)
    return np.where(done, dist, np.nan)


@pandas_udf(DoubleType())
def _vincenty_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    return pd.Series(vincenty_metres(lat1, lon1, lat2, lon2))


def geodesic_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Column of WGS-84 distances in metres; null where a coordinate is null or it does not converge."""
    d = _vincenty_udf(lat1, lon1, lat2, lon2)
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def initial_heading(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Degrees clockwise from north, to 4 decimals, in which the great circle to the second point starts.

    Null where a coordinate is null or the points are equal or opposite to within a millionth of a degree.
    """
    a, b, d = F.radians(lat1), F.radians(lat2), F.radians(lon2 - lon1)
    east, north = F.sin(d) * F.cos(b), F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(d)
    turn = F.degrees(F.atan2(east, north))
    # The two parts together are the sine of the distance.
    return F.when(F.hypot(east, north) > math.radians(1e-6), F.round(F.when(turn < 0, turn + 360).otherwise(turn), 4) % 360)
