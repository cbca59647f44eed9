"""Noise samplers written as column expressions over keyed uniforms.

These give calibrated noise, not certified differential privacy: floating
point samplers leak low-order bits (Mironov, 2012) and anyone holding the seed
can subtract the noise.  Keep seeds secret and out of lineage records.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def laplace_noise(u: Column, scale: Column | float) -> Column:
    """Inverse-CDF Laplace(0, scale) draw from a uniform ``u`` in (0, 1)."""
    b = scale if isinstance(scale, Column) else F.lit(float(scale))
    centred = u - F.lit(0.5)
    return -b * F.signum(centred) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(centred))


def gaussian_noise(u1: Column, u2: Column, sigma: Column | float) -> Column:
    """Box-Muller N(0, sigma^2) draw from two independent uniforms in (0, 1)."""
    s = sigma if isinstance(sigma, Column) else F.lit(float(sigma))
    return s * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def gaussian_sigma(epsilon: float, delta: float, sensitivity: float) -> float:
    """Classic Gaussian-mechanism scale, valid for 0 < epsilon < 1."""
    return sensitivity * math.sqrt(2.0 * math.log(1.25 / delta)) / epsilon
