"""Kinematic quantities derived from an event's measurements. Nulls propagate."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, hypot, lit, sqrt, when

# The muon's rest mass, and the b-tag threshold above which a jet counts as a b-jet.
MUON_MASS = 0.105
BTAG_CUT = 0.5


def lepton_energy(pt: Column, mass: float = MUON_MASS) -> Column:
    """Return the transverse energy of a lepton with the given momentum and rest mass."""
    return hypot(pt, lit(mass))


def scalar_sum(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right."""
    return reduce(operator.add, terms)


def transverse_mass(pt: Column, phi: Column, met: Column, met_phi: Column) -> Column:
    """Return the transverse mass of a lepton and missing energy; NaN for a negative radicand."""
    angular_factor = 2 * (1 - cos(phi - met_phi))
    # Take the square roots separately when the product of two very large momenta overflows.
    overflow_safe_mass = sqrt(angular_factor) * sqrt(F.abs(pt)) * sqrt(F.abs(met))
    return when(pt * met == math.inf, overflow_safe_mass).otherwise(
        sqrt(pt * met * angular_factor)
    )


def count_above(values: Iterable[Column], threshold: float = BTAG_CUT) -> Column:
    """Count values strictly above the threshold. NaN counts, as Spark orders it above any number."""
    return scalar_sum((value > threshold).cast("int") for value in values)
