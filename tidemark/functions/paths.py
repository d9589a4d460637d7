"""Path expressions over recorder file paths ``DATA/date=<yyyyMMdd>/<folders>/<name>``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


WILDCARDS = re.compile(r"[\\*?\[\]{}]")


def without_wildcards(path: str) -> str:
    """A pattern that matches exactly ``path``."""
    return WILDCARDS.sub(r"\\\g<0>", path)


def split_pattern(path: str) -> tuple[str, str]:
    """The folders of ``path`` before the first one with a wildcard, and the rest."""
    parts = path.split("/")
    fixed = next((i for i, part in enumerate(parts) if WILDCARDS.search(part)), len(parts))
    return "/".join(parts[:fixed]), "/".join(parts[fixed:])


def scanned_path() -> Column:
    """The path of the file that a scanned row comes from; ``_metadata.file_path`` is its percent-encoded form."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def segments(path: Column) -> Column:
    return F.split(path, "/")


def folder_of(path: Column) -> Column:
    """The recorder folder of a file: its path without the root and ``date=`` segments and without the name.

    ``DATA/date=20221001/site-nord/Prüfstand 4/unit_03/rec.parquet`` gives
    ``site-nord/Prüfstand 4/unit_03``.
    """
    parts = segments(path)
    return F.array_join(F.slice(parts, 3, F.greatest(F.size(parts) - 3, F.lit(0))), "/")


def folder_day(path: Column) -> Column:
    """The ``yyyyMMdd`` of a path's second segment ``date=<yyyyMMdd>``, null when it has none."""
    second = F.element_at(segments(path), 2)
    return F.when(second.rlike(r"^date=[0-9]{8}\z"), F.substring(second, 6, 8))


def file_name(path: Column) -> Column:
    return F.element_at(segments(path), -1)
