"""What a text column stands for, judged by its values.

Standardised values are looked up in the published code lists that ship with Java (countries, currencies);
others are told by their shape. Only kinds whose values look like any other number (postal codes
and coordinates) also need a column name that says so.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Share of a column's non-null cells that must be of a kind, and the fewest cells to judge by.
MIN_SHARE = 0.8
MIN_CELLS = 3

UUID = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$"
_MAIL = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$"
_WEB = r"^(https?|ftp)://\S+$"
_INTERNATIONAL_PHONE = r"^\+([ ().-]*\d){8,15}[ ().-]*$"
_IPV4 = r"^BYTE(\.BYTE){3}$".replace("BYTE", r"([01]?\d?\d|2[0-4]\d|25[0-5])")
_IPV6 = r"^(\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}$|^[\p{XDigit}:]*::[\p{XDigit}:.]*$"
_SHARE = r"^[+-]?\d+(\.\d+)?\s*%$"
#: All texts that a cast takes for true or false, in lower case; the cast itself is slow for any other.
_BOOLEAN = r"^[\x00-\x20\x7F]*(t|true|y|yes|1|f|false|n|no|0)[\x00-\x20\x7F]*$"
_POSTAL = r"^\d{4,5}(-\d{4})?$"

#: Names that tell apart what numbers alone can't.
NAMED = {"postal_code": r"(^|_)(zip|postal)", "latitude": r"(^|_)lat(itude)?(_|$)", "longitude": r"(^|_)(lng|lon(gitude)?)(_|$)"}


def iso_codes(spark: SparkSession) -> dict[str, list[str]]:
    """Country codes (ISO 3166, two letters) and currency codes (ISO 4217) known to the Java runtime."""
    java = spark.sparkContext._jvm.java.util
    return {
        "country": sorted(java.Locale.getISOCountries()),
        "currency": sorted(c.getCurrencyCode() for c in java.Currency.getAvailableCurrencies()),
    }


def kinds_of(v: Column, codes: dict[str, list[str]]) -> dict[str, Column]:
    """For each kind, whether a non-null text is of it; earlier kinds win ties.

    Patterns are slow, so most are only tried on texts that hold a character they need.
    """
    degrees = F.when(v.rlike(r"^[+-]?\d{1,3}(\.\d+)?$"), F.abs(v.try_cast("double")))
    return {
        "email": v.contains("@") & v.rlike(_MAIL),
        "url": v.contains("://") & v.rlike(_WEB),
        "uuid": (F.octet_length(v) >= 36) & v.rlike(UUID),
        "ip_address": (v.contains(".") & v.rlike(_IPV4)) | (v.contains(":") & v.rlike(_IPV6)),
        "phone": v.startswith("+") & v.rlike(_INTERNATIONAL_PHONE),
        "country": v.isin(codes["country"]),
        "currency": v.isin(codes["currency"]),
        "percentage": v.contains("%") & v.rlike(_SHARE),
        "postal_code": (F.octet_length(v) <= 13) & v.rlike(_POSTAL),
        "latitude": degrees <= 90,
        "longitude": degrees <= 180,
        "boolean": F.lower(v).rlike(_BOOLEAN),
    }


def name_allows(kind: str, column_name: str) -> bool:
    """Whether a column of this name may be of the kind."""
    return kind not in NAMED or re.search(NAMED[kind], column_name.lower()) is not None
