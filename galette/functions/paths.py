"""File-name expressions: URL basename, percent-decoding, stems, folder checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions treated as images, matched on the lower-cased name.
IMAGE_EXTENSIONS = (".png", ".jpg", ".jpeg")

IMAGE_FOLDER = "images/"
SIDECAR_FOLDER = "datas/"
SIDECAR_SUFFIX = ".json"


def url_basename(url: Column) -> Column:
    """The text after the last '/'; a query string is kept."""
    return F.substring_index(url, "/", -1)


def percent_decode(text: Column) -> Column:
    """Decode '%XY' escapes as UTF-8, leaving '+' and a stray '%' literal.

    ``try_url_decode`` follows form encoding ('+' is a space, a stray '%' is an
    error), so both are escaped before decoding.
    """
    protected = F.regexp_replace(
        F.regexp_replace(text, r"\+", "%2B"), r"%(?![0-9A-Fa-f]{2})", "%25"
    )
    return F.try_url_decode(protected)


def file_stem(name: Column) -> Column:
    """The name without its last extension; a leading dot is not an extension."""
    return F.regexp_replace(name, r"^(\.*[^.].*)\.[^.]*$", "$1")


def file_extension(name: Column) -> Column:
    """Lower-cased text after the last dot, '' when there is none or the only dot is first."""
    has_ext = name.rlike(r"^\.*[^.].*\.[^.]*$")
    return F.when(has_ext, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def is_safe_name(name: Column) -> Column:
    """False for names that would leave their folder: separators, '.' or '..'."""
    return ~(name.contains("/") | name.contains("\\") | name.isin(".", ".."))


def has_image_extension(name: Column) -> Column:
    """Lower-cased name ends with .png, .jpg or .jpeg."""
    lowered = F.lower(name)
    cond = None
    for ext in IMAGE_EXTENSIONS:
        c = lowered.endswith(ext)
        cond = c if cond is None else (cond | c)
    return cond


def folder_file_name(path: Column, folder: str = IMAGE_FOLDER) -> Column:
    """File name of a path directly inside ``folder`` (no further '/'), else null."""
    rest = F.substring(path, F.lit(len(folder) + 1), F.length(path))
    return F.when(path.startswith(folder) & ~rest.contains("/"), rest)


def sidecar_image_id(path: Column) -> Column:
    """Image id of a sidecar path 'datas/<image_id>.json' (case-sensitive suffix), else null."""
    inner = F.substring(
        path, F.lit(len(SIDECAR_FOLDER) + 1), F.length(path) - len(SIDECAR_FOLDER) - len(SIDECAR_SUFFIX)
    )
    ok = (
        path.startswith(SIDECAR_FOLDER)
        & path.endswith(SIDECAR_SUFFIX)
        & (F.length(path) >= len(SIDECAR_FOLDER) + len(SIDECAR_SUFFIX))
    )
    return F.when(ok, inner)
