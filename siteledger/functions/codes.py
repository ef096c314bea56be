"""Code schemes that turn registry codes and flags into labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Federal generator codes and their labels, per labelling scheme.
# standard: account reports; reporter: shipment reports; industry: benchmark
# classes, where very small generators count as small and NULL stays NULL.
GENERATOR_SCHEMES = {
    "standard": ({"1": "LQG", "2": "SQG", "3": "VSQG", "N": "Not a Generator"}, "Other", "Other"),
    "reporter": ({"1": "LQG", "2": "SQG", "3": "VSQG", "N": "NON REPORTER"}, "OTHER", "OTHER"),
    "industry": ({"1": "LQG", "2": "SQG", "3": "SQG", "N": "Non-reporter"}, "Unknown", None),
}


def generator_status(col: Column | str = "fed_waste_generator", scheme: str = "standard") -> Column:
    """Label a federal generator code by exact match.

    ``scheme`` picks the label set from :data:`GENERATOR_SCHEMES`; unknown
    codes get the scheme's default and NULL gets its NULL label.
    """
    if scheme not in GENERATOR_SCHEMES:
        raise ValueError(f"unknown generator scheme: {scheme!r}")
    mapping, other, null_label = GENERATOR_SCHEMES[scheme]
    c = _col(col)
    expr = F.when(c.isNull(), F.lit(null_label))
    for code, label in mapping.items():
        expr = expr.when(c == code, F.lit(label))
    return expr.otherwise(F.lit(other))


GENERATOR_CODES = ("1", "2", "3")


def handler_type(prefix: str = "") -> Column:
    """Handler type from activity flags: Generator, Transporter, TSD Facility or Other."""
    gen = F.col(prefix + "fed_waste_generator")
    return (F.when(gen.isin(*GENERATOR_CODES), "Generator")
            .when(F.col(prefix + "transporter") == "Y", "Transporter")
            .when(F.col(prefix + "tsd_activity") == "Y", "TSD Facility")
            .otherwise("Other"))


def handler_size(prefix: str = "") -> Column:
    """Generator size from flags: large when it handles large-quantity waste."""
    gen = F.col(prefix + "fed_waste_generator")
    return (F.when(F.col(prefix + "lqhuw") == "Y", "Large Quantity Generator")
            .when(gen.isin(*GENERATOR_CODES), "Small Quantity Generator")
            .otherwise("Non-Generator"))


# Air-program operating status codes that count a site as operating.
ACTIVE_AIR_CODES = ("OPR", "SEA", "TMP", "CNS", "PLN")

# Water-permit status codes that count a permit as in force.
ACTIVE_PERMIT_CODES = ("EFF", "ADC")


def is_active_air_status(col: Column | str) -> Column:
    """Trimmed status code is one of :data:`ACTIVE_AIR_CODES` (case-sensitive)."""
    return F.coalesce(F.trim(_col(col)).isin(*ACTIVE_AIR_CODES), F.lit(False))
