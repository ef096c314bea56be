"""Read the parts of printed hazardous-materials shipping descriptions.

A description such as ``UN1993, WASTE LIQUIDS, N.O.S. (ACETONE), 3, PG II``
begins with a UN number and ends with hazard class and packing group.  What
lies between is the shipping name, with the technical names in parentheses
behind it.  One pattern holds all parts, so each field reads the text once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHIPPING_FIELDS = ("un_number", "shipping_name", "technical_names", "hazard_class",
                   "subsidiary_class", "packing_group")

_CLASS, _SUBSIDIARY, _GROUP = "[0-9]{1,2}(?:[.][0-9])?", "[(][^)]*[)]", "[IVX]{1,3}"

#: The end: a comma, the hazard class, perhaps a subsidiary class in parentheses, and the packing group.
_ENDING = rf",\s*{_CLASS}\s*(?:{_SUBSIDIARY})?\s*,?\s*(?:PG)?\s*{_GROUP}"

#: A whole description, with a group for each of the fields.
_DESCRIPTION = "".join([
    "(?s)^(?>.*?(UN[0-9]{4}),)",  # only the first UN number counts
    f"(?!{_ENDING})",  # a name is needed
    # The shortest name counts, so it stops at the first parenthesis that is closed right before an ending.
    # Without such a one, parentheses belong to the name.
    rf"([^(]+?|.+?(?={_ENDING}))(?:[(](.*?)[)]\s*)?",
    rf",\s*({_CLASS})\s*({_SUBSIDIARY})?\s*,?\s*(?:PG)?\s*({_GROUP})"])


def shipping_field(col: Column | str, field: str) -> Column:
    """One parsed field; '' when the description does not fit, NULL for NULL."""
    found = F.regexp_extract(col, _DESCRIPTION, SHIPPING_FIELDS.index(field) + 1)
    return F.trim(F.btrim(found, F.lit("()")) if field == "subsidiary_class" else found)


def parse_shipping_description(col: Column | str) -> list[Column]:
    """All six parsed fields as named columns."""
    return [shipping_field(col, f).alias(f) for f in SHIPPING_FIELDS]
