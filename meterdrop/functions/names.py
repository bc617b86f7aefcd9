"""Parsing listed paths into retailer, period, family, serial and version."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# /UsuariosK/<retailer>/SIC/COMERCIA/<period>/<file_name>, every segment non-empty.
PATH_PATTERN = r"^/UsuariosK/([^/]+)/SIC/COMERCIA/([^/]+)/([^/]+)$"
# <family><serial>.<version>: family is the text before the first digit (maybe
# empty), serial runs from that digit to the only dot, version follows the dot.
FILE_NAME_PATTERN = r"^([^0-9.]*)([0-9][^.]*)[.]([^.]+)$"


def file_name(path: Column) -> Column:
    """The last path segment, as written."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def path_parts(path: Column) -> dict[str, Column]:
    """retailer, period and file_name of a well-formed path (else empty strings)."""
    return {
        "retailer": F.regexp_extract(path, PATH_PATTERN, 1),
        "period": F.regexp_extract(path, PATH_PATTERN, 2),
        "file_name": F.regexp_extract(path, PATH_PATTERN, 3),
    }


def name_parts(name: Column) -> dict[str, Column]:
    """family, serial and version of a file name that parses."""
    return {
        "family": F.regexp_extract(name, FILE_NAME_PATTERN, 1),
        "serial": F.regexp_extract(name, FILE_NAME_PATTERN, 2),
        "version": F.regexp_extract(name, FILE_NAME_PATTERN, 3),
    }


def reject_reason(path: Column) -> Column:
    """Why a path cannot be cataloged, or null when it can.

    The first that applies: bad_path, no_extension (no dot, or a trailing one),
    extra_dots (more than one dot), no_serial (no digit before the dot).
    """
    name = file_name(path)
    dots = F.length(name) - F.length(F.replace(name, F.lit("."), F.lit("")))
    return (
        F.when(~path.rlike(PATH_PATTERN), F.lit("bad_path"))
        .when((dots == 0) | name.endswith("."), F.lit("no_extension"))
        .when(dots > 1, F.lit("extra_dots"))
        .when(~name.rlike(FILE_NAME_PATTERN), F.lit("no_serial"))
    )
