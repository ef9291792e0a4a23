"""Colour-space conversions as native column expressions (sRGB, CIELAB under D65, HSV)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Linear sRGB to CIE XYZ (rows X, Y, Z) and the D65 reference white.
RGB_TO_XYZ = np.array([[0.412453, 0.357580, 0.180423],
                       [0.212671, 0.715160, 0.072169],
                       [0.019334, 0.119193, 0.950227]])
D65_WHITE = (0.95047, 1.0, 1.08883)
XYZ_TO_RGB = np.linalg.inv(RGB_TO_XYZ)
_EPS = 0.008856  # CIE threshold between the cube-root and linear parts of f(t)


def _lin(c: Column) -> Column:
    return F.when(c <= 0.04045, c / 12.92).otherwise(F.pow((c + 0.055) / 1.055, 2.4))


def _f(t: Column) -> Column:
    return F.when(t > _EPS, F.cbrt(t)).otherwise(7.787 * t + 16.0 / 116.0)


def rgb_to_lab(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """CIELAB (L, a, b) of sRGB channels in 0-1."""
    lin = [_lin(c) for c in (r, g, b)]
    xyz = [sum(lin[j] * float(RGB_TO_XYZ[i, j]) for j in range(3)) / D65_WHITE[i] for i in range(3)]
    fx, fy, fz = (_f(v) for v in xyz)
    return 116.0 * fy - 16.0, 500.0 * (fx - fy), 200.0 * (fy - fz)


def lab_to_rgb(l_: Column, a: Column, b: Column) -> tuple[Column, Column, Column]:
    """sRGB channels in 0-1 (clipped) of CIELAB values; inverse of :func:`rgb_to_lab`."""
    fy = (l_ + 16.0) / 116.0
    fx, fz = fy + a / 500.0, fy - b / 200.0

    def inv(f):
        return F.when(F.pow(f, 3) > _EPS, F.pow(f, 3)).otherwise((f - 16.0 / 116.0) / 7.787)
    xyz = [inv(f) * w for f, w in zip((fx, fy, fz), D65_WHITE)]
    out = []
    for i in range(3):
        c = sum(xyz[j] * float(XYZ_TO_RGB[i, j]) for j in range(3))
        c = F.when(c <= 0.0031308, 12.92 * c).otherwise(1.055 * F.pow(F.when(c > 0, c).otherwise(0.0), 1 / 2.4) - 0.055)
        out.append(F.when(c < 0, 0.0).when(c > 1, 1.0).otherwise(c))
    return tuple(out)


def rgb_to_hsv(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """Hexcone HSV, each component in 0-1; greys have hue 0 and black saturation 0."""
    mx = F.greatest(r, g, b)
    mn = F.least(r, g, b)
    delta = mx - mn
    h = (F.when(delta == 0, F.lit(0.0))
          .when(b == mx, 4.0 + (r - g) / delta)
          .when(g == mx, 2.0 + (b - r) / delta)
          .otherwise((g - b) / delta))
    h = F.when(delta == 0, F.lit(0.0)).otherwise(F.pmod(h / 6.0, F.lit(1.0)))
    s = F.when(mx == 0, F.lit(0.0)).otherwise(delta / mx)
    return h, s, mx
