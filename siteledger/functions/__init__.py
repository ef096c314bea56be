"""Column-to-Column helpers used by every job."""

from siteledger.functions.codes import (ACTIVE_AIR_CODES, GENERATOR_SCHEMES, generator_status,
                                        handler_size, handler_type, is_active_air_status)
from siteledger.functions.dates import (days_between, parse_compact, parse_date, parse_mdy_dash,
                                        parse_mdy_slash, quarter_label, snapshot_stamp, week_monday)
from siteledger.functions.hazmat import parse_shipping_description, shipping_field
from siteledger.functions.nested import flatten_structs
from siteledger.functions.numbers import amount_or_zero, pct, round_to, safe_ratio, to_decimal, to_double
from siteledger.functions.text import (code_prefix, composite_key, contains_ci, email_domain,
                                       exclude_patterns, is_present, like, like_all, like_any,
                                       normalize_text, street_address, url_id)

__all__ = [
    "ACTIVE_AIR_CODES", "GENERATOR_SCHEMES", "amount_or_zero", "code_prefix",
    "composite_key", "contains_ci", "days_between", "email_domain",
    "exclude_patterns", "flatten_structs", "generator_status", "handler_size", "handler_type",
    "is_active_air_status", "is_present", "like", "like_all", "like_any", "normalize_text",
    "parse_compact", "parse_date", "parse_mdy_dash", "parse_mdy_slash", "parse_shipping_description",
    "pct", "quarter_label", "round_to", "safe_ratio", "shipping_field", "snapshot_stamp",
    "street_address", "to_decimal", "to_double", "url_id", "week_monday",
]
